"""Printable ranking reports, one text block per window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Report layout: a 35-character rule, the window-end line, one line per entry,
# a 31-character closing rule and a blank line.
HEADER_RULE = "=" * 35
FOOTER_RULE = "=" * 31
WINDOW_END_LABEL = "窗口结束时间："
ENTRY_TEMPLATE = "NO %d: 商品ID = %d 热门度 = %d\n"


def ranking_report(ranked: DataFrame, window_end: str = "window_end", rank: str = "rank",
                   item: str = "item_id", cnt: str = "cnt") -> DataFrame:
    """Fold the ranked rows of each window (a handful per window) into one text block.

    The window end is printed minus one millisecond, in UTC, as the last
    instant that belongs to the window.
    """
    entries = F.sort_array(F.collect_list(F.struct(F.col(rank).alias("r"), F.col(item).alias("i"), F.col(cnt).alias("c"))))
    lines = F.array_join(F.transform(entries, lambda e: F.format_string(ENTRY_TEMPLATE, e["r"], e["i"], e["c"])), "")
    shown_end = F.date_format(F.col(window_end) - F.expr("INTERVAL 1 MILLISECOND"), "yyyy-MM-dd HH:mm:ss.SSS")
    return ranked.groupBy(window_end).agg(
        F.concat(
            F.lit(HEADER_RULE + "\n" + WINDOW_END_LABEL), F.first(shown_end), F.lit("\n"),
            lines, F.lit(FOOTER_RULE + "\n\n"),
        ).alias("report")
    )
