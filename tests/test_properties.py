"""Property tests over generated inputs: the name rule is idempotent and the list
split and join used for storage are inverse for cleaned values."""

from hypothesis import given, settings
from hypothesis import strategies as st

from cinetidy.functions.names import snake_case

NAME_CHARS = st.sampled_from(list("abcXYZ019_é"))


@given(st.text(NAME_CHARS, min_size=1, max_size=12))
def test_snake_case_is_idempotent(name):
    once = snake_case(name)
    assert snake_case(once) == once
    assert once == once.lower()


ITEM = st.text(st.sampled_from(list("ab ,x")), max_size=5).filter(lambda s: "," not in s)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.lists(ITEM, min_size=1, max_size=4), min_size=1, max_size=6))
def test_split_inverts_join_for_trimmed_lists(spark, lists):
    from pyspark.sql import functions as F

    from cinetidy.functions.columns import split_list

    # Cleaned lists never start or end with a space: the whole value was trimmed.
    cleaned = [xs for xs in lists if not xs[0].startswith(" ") and not xs[-1].endswith(" ")]
    if not cleaned:
        return
    df = spark.createDataFrame([(xs,) for xs in cleaned], "xs ARRAY<STRING>")
    back = df.select(split_list(F.array_join("xs", ",")).alias("ys"), "xs")
    assert all(r["xs"] == r["ys"] for r in back.collect())
