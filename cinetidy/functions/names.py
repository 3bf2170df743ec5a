"""Column-name conversion from the dumps' camelCase to snake_case."""

from __future__ import annotations

import re

# An ASCII lowercase letter or digit directly followed by an ASCII capital.
_BOUNDARY = re.compile(r"([a-z0-9])([A-Z])")


def snake_case(name: str) -> str:
    """Insert ``_`` at each lower-to-upper boundary, then lowercase the whole name.

    Runs of capitals stay together: ``isOriginalTitle`` -> ``is_original_title``,
    ``top10List`` -> ``top10_list``, ``HTTPCode`` -> ``httpcode``.
    """
    return _BOUNDARY.sub(r"\1_\2", name).lower()


def snake_case_all(names: list[str]) -> list[str]:
    """snake_case every name, failing when two names would collide."""
    seen: dict[str, str] = {}
    out = []
    for name in names:
        clean = snake_case(name)
        if clean in seen:
            raise ValueError(
                f"columns {seen[clean]!r} and {name!r} both become {clean!r}"
            )
        seen[clean] = name
        out.append(clean)
    return out
