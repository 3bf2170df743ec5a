"""Operations that prepare text for training language models.

Each module holds one operation over a table of documents, pages, conversations or
vectors. All of them read whole tables and whole texts, tolerate nulls in any column,
and keep their intermediate data in the cluster's shared folder.
"""
