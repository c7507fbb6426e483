"""Filter large tables by id during the scan, avoiding a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    when,
)

from slotledger.operators.frames import materialize
from slotledger.operators.joins import is_small, join_on, lookup

_WORDS = 16
_LOG2_IDS_PER_WORD = 6
_LOG2_IDS_PER_BITMAP = 10

# Caps the broadcast at 64 MB of bitmap data, enough for half a billion densely packed ids.
MAX_BITMAPS = 500_000


class IdSet:
    """A set of integer ids from a single-column DataFrame, used to filter tables on that column.

    If the ids are too large to broadcast as rows, they are broadcast as exact bitmaps. The
    filtered table is shuffled only if the bitmaps also exceed their limit. With ``null_safe``,
    null is treated as an id.
    """

    def __init__(self, ids_df: DataFrame, null_safe: bool = False):
        (self._key,) = ids_df.columns
        self._ids = ids_df if null_safe else ids_df.dropna()
        self._null_safe = null_safe
        self._bitmaps = None if is_small(ids_df) else materialize(self._as_bitmaps())
        self.is_broadcast = (
            self._bitmaps is None or self._bitmaps.count() <= MAX_BITMAPS
        )

    def keep(
        self, df: DataFrame, spread_by: Sequence[str] = ("appointment_id",)
    ) -> DataFrame:
        """Return rows whose id is in the set (semi join). See ``lookup`` for ``spread_by``."""
        return self._filter(df, "semi", spread_by)

    def drop(
        self, df: DataFrame, spread_by: Sequence[str] = ("appointment_id",)
    ) -> DataFrame:
        """Return rows whose id is not in the set (anti join)."""
        return self._filter(df, "anti", spread_by)

    def _filter(self, df: DataFrame, how: str, spread_by: Sequence[str]) -> DataFrame:
        on = [self._key]
        if not self.is_broadcast:
            return lookup(
                df, self._ids, on, how, spread_by=spread_by, null_safe=self._null_safe
            )
        if self._bitmaps is None:
            return join_on(df, broadcast(self._ids), on, how, self._null_safe)
        bitmap_id, word_index, mask = self._place()
        is_set = col("_words")[word_index].bitwiseAND(mask) != 0
        return df.join(
            broadcast(self._bitmaps), (bitmap_id == col("_bitmap")) & is_set, how
        )

    def _as_bitmaps(self) -> DataFrame:
        bitmap_id, word_index, mask = self._place()
        words = [
            bit_or(when(word_index == i, mask).otherwise(0)) for i in range(_WORDS)
        ]
        return self._ids.groupBy(bitmap_id.alias("_bitmap")).agg(
            array(*words).alias("_words")
        )

    def _place(self) -> tuple[Column, Column, Column]:
        """Return an id's bitmap id, word index and bit mask. Null maps to a reserved bitmap."""
        id_col = col(self._key).cast("bigint")
        bitmap_id = coalesce(shiftright(id_col, _LOG2_IDS_PER_BITMAP), lit(2**62))
        offset = pmod(coalesce(id_col, lit(0)), 2**_LOG2_IDS_PER_BITMAP).cast("int")
        mask = call_function(
            "shiftleft", lit(1).cast("bigint"), offset % 2**_LOG2_IDS_PER_WORD
        )
        return bitmap_id, shiftright(offset, _LOG2_IDS_PER_WORD), mask
