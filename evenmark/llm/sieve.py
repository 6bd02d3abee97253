"""Filter documents by a set of keys without shuffling the document text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenmark.functions import ColumnOrName
from evenmark.workspace import tabled

# Maximum number of rows to broadcast, for both bitmap filters and ID lists.
MAX_BROADCAST_ROWS = 1 << 20


class BitmapFilter:
    """A Bloom-style bitmap of hashed keys, with a size bound that is independent of the number of keys.

    There are no false negatives. False positives become more likely as the bitmap fills up, so matching rows
    need an exact check afterwards.
    """

    def __init__(self, keys: DataFrame):
        word_index, bit_mask = self._place(keys.columns)
        self._bitmap = tabled(
            keys.groupBy(word_index.alias("word")).agg(F.bit_or(bit_mask).alias("bits"))
        )

    def passing(self, df: DataFrame, key: Sequence[ColumnOrName]) -> DataFrame:
        """Return rows whose key may be in the filter. Key types must match those used to build the filter."""
        return self._join(df, key, "left_semi")

    def stopped(self, df: DataFrame, key: Sequence[ColumnOrName]) -> DataFrame:
        """Return rows whose key is definitely not in the filter."""
        return self._join(df, key, "left_anti")

    def marked(
        self, df: DataFrame, key: Sequence[ColumnOrName], name: str
    ) -> DataFrame:
        """Return all rows with a boolean column ``name`` indicating whether the key may be in the filter."""
        return self._join(df, key, "left").select(
            df["*"], self._bitmap["word"].isNotNull().alias(name)
        )

    def _join(self, df: DataFrame, key: Sequence[ColumnOrName], how: str) -> DataFrame:
        word_index, bit_mask = self._place(key)
        is_set = (self._bitmap["word"] == word_index) & (
            self._bitmap["bits"].bitwiseAND(bit_mask) != 0
        )
        return df.join(F.broadcast(self._bitmap), is_set, how)

    @staticmethod
    def _place(key: Sequence[ColumnOrName]) -> tuple[Column, Column]:
        bit_index = F.pmod(F.xxhash64(*key), F.lit(MAX_BROADCAST_ROWS * 64)).cast("int")
        return F.shiftright(bit_index, 6), F.call_function(
            "shiftleft", F.lit(1).cast("long"), bit_index % 64
        )


def exclude_doc_ids(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_df`` on ``doc_id``, broadcasting the IDs only if they fit the row limit."""
    ids = tabled(excluded_df.select("doc_id"))
    hinted_ids = (
        F.broadcast(ids)
        if ids.count() <= MAX_BROADCAST_ROWS
        else ids.hint("shuffle_hash")
    )
    return docs.join(hinted_ids, docs["doc_id"] == ids["doc_id"], "left_anti")
