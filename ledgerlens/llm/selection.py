"""Taking documents out of a table by id."""

from pyspark.sql import DataFrame


def without_ids(docs: DataFrame, dropped: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id is not in the one column of ``dropped``.

    Columns are unchanged, whatever their names; a row without an id stays.
    """
    ids = dropped.distinct()
    return docs.join(ids, docs[id_column] == ids[ids.columns[0]], "left_anti")
