"""Count-sketch deltas sent by remote collectors.

Each collector summarises its share of a stream per five-minute interval as
a sparse sketch delta (``collector_id, interval_start, width, row_idx,
bucket, counter, mass``).  Deltas may be delivered twice (exact repeats) and
some cells are corrupt (a bucket outside the row).  Because the sketch is
linear, the deltas of all collectors add up, cell by cell, to the sketch of
the whole stream, as long as only sketches of one width (and one set of hash
coefficients) are added together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trisketch.functions.hashing import column_hash
from trisketch.functions.medians import upper_median
from trisketch.operators.sketch import CELL, relative_error

#: Seconds that one delta covers.
INTERVAL_SECONDS = 300
DELTA_KEY = ["collector_id", "interval_start", "width", "row_idx", "bucket"]


def bucket_in_row() -> F.Column:
    return (F.col("bucket") >= 0) & (F.col("bucket") < F.col("width"))


def classify_deltas(deltas: DataFrame, draws: DataFrame) -> DataFrame:
    """Distinct delta rows with ``reason``: NULL for a valid cell, ``bucket``
    for a cell outside its row, ``row_idx`` for a row without hash
    coefficients.  Repeated deliveries collapse to one row; ``draws`` (the
    coefficient table, one row per draw) is tiny and joined by broadcast."""
    distinct = deltas.dropDuplicates(DELTA_KEY)
    known = draws.select(F.col("draw_id").alias("row_idx"), F.lit(True).alias("_known")).distinct()
    flagged = distinct.join(known, "row_idx", "left")
    reason = (
        F.when(~bucket_in_row(), F.lit("bucket"))
        .when(F.col("_known").isNull(), F.lit("row_idx"))
        .otherwise(F.lit(None).cast("string"))
    )
    return flagged.select(*deltas.columns, reason.alias("reason"))


def merged_sketch(valid: DataFrame, keys=("width",)) -> DataFrame:
    """Cell-wise sums of valid, distinct delta rows: ``keys…, row_idx,
    bucket, counter, mass``; cells without mass are left out."""
    return (
        valid.groupBy(*keys, *CELL)
        .agg(F.sum("counter").alias("counter"), F.sum("mass").alias("mass"))
        .where(F.col("mass") != 0)
    )


def collector_similarity(valid: DataFrame) -> DataFrame:
    """How much each collector's traffic resembles everyone else's: ``width,
    collector_id, depth, similarity``.

    The similarity is the upper median over sketch rows of the cosine between
    the collector's cells and the summed cells of all other collectors of its
    width; rows where either side is all zero are left out.  The others' cells
    are the total minus the collector's own, so its own cells suffice."""
    cell = ["width", *CELL]
    own = valid.groupBy(*cell, "collector_id").agg(F.sum("counter").alias("c"))
    total = own.groupBy(*cell).agg(F.sum("c").alias("t"))

    def dot(a: str, b: str) -> Column:
        return F.sum(F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(19,0)"))

    row_totals = total.groupBy("width", "row_idx").agg(dot("t", "t").alias("tt"))
    per_row = own.join(total, cell).groupBy("width", "row_idx", "collector_id").agg(dot("c", "c").alias("cc"), dot("c", "t").alias("ct"))
    others = F.col("tt") - F.col("ct") - F.col("ct") + F.col("cc")
    cosine = (F.col("ct") - F.col("cc")).cast("double") / F.sqrt(F.col("cc").cast("double") * others.cast("double"))
    rows = per_row.join(row_totals, ["width", "row_idx"]).select(
        "width", "collector_id", F.when((F.col("cc") > 0) & (others > 0), cosine).alias("s")
    )
    return rows.groupBy("width", "collector_id").agg(
        F.count("s").cast("int").alias("depth"), upper_median(F.collect_list("s")).alias("similarity")
    )


def interval_frequencies(items: DataFrame, valid: DataFrame) -> DataFrame:
    """``width, interval_start, item, freq`` of logged items (``collector_id,
    received_at, item``) over the collectors that sent a delta of that width for
    that interval.  NULL items and times count nowhere.

    Items are counted per second first, so a busy collector's log shrinks before
    it is shuffled.  An interval overlaps at most two slots of its own length: the
    join is on the slot, and the exact bounds decide inside it."""
    start, time = F.unix_seconds("interval_start"), F.unix_seconds("received_at")
    senders = valid.select("width", "interval_start", "collector_id").distinct()
    first = F.floor(start / INTERVAL_SECONDS)
    covered = senders.withColumn("slot", F.explode(F.array(first, first + 1)))
    known = F.col("item").isNotNull() & F.col("received_at").isNotNull()
    counted = items.where(known).groupBy("collector_id", time.alias("second"), "item").agg(F.count(F.lit(1)).alias("n"))
    logged = counted.withColumn("slot", F.floor(F.col("second") / INTERVAL_SECONDS)).join(covered, ["collector_id", "slot"])
    inside = (F.col("second") >= start) & (F.col("second") < start + INTERVAL_SECONDS)
    return logged.where(inside).groupBy("width", "interval_start", "item").agg(F.sum("n").alias("freq"))


def point_estimates(points: DataFrame, sketches: DataFrame, draws: DataFrame, keys: list[str]) -> DataFrame:
    """``points`` (``keys…, item`` and more) with ``est``, the upper median of the
    row estimates of the item in the sketch of the same keys.

    Every point meets each row of its sketch once and looks up one cell by a join
    on keys, row and bucket, so any number of sketches is asked at once.
    ``keys`` include ``width``; a cell that is missing counts 0."""
    rows = sketches.select(*keys, "row_idx").distinct().join(F.broadcast(draws.withColumnRenamed("draw_id", "row_idx")), "row_idx")
    asked = points.join(rows, keys).withColumn("bucket", column_hash(F.col("item"), F.col("a1"), F.col("b1"), F.col("width")).cast("int"))
    sign = F.when(column_hash(F.col("item"), F.col("a2"), F.col("b2"), 2) == 0, -1).otherwise(1)
    found = asked.join(sketches.select(*keys, *CELL, "counter"), [*keys, *CELL], "left")
    one = sign * F.coalesce("counter", F.lit(0))
    return found.groupBy(*points.columns).agg(upper_median(F.collect_list(one)).alias("est"))


def sketch_errors(valid: DataFrame, items: DataFrame, draws: DataFrame, left: int, right: int, k: int) -> DataFrame:
    """Accuracy of the merged sketch of each width and interval on the ``k`` most
    frequent logged items in ``[left, right]``: ``width, interval_start, k_used,
    avg_rel_error``."""
    keys = ["width", "interval_start"]
    freqs = interval_frequencies(items.where(F.col("item").between(left, right)), valid)
    order = Window.partitionBy(*keys).orderBy(F.col("freq").desc(), "item")
    top = freqs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).drop("rank")
    errors = point_estimates(top, merged_sketch(valid, keys), draws, keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg(relative_error(F.col("freq"), F.col("est"))).alias("avg_rel_error")
    )
    return valid.select(*keys).distinct().join(errors, keys, "left").select(*keys, F.coalesce("n", F.lit(0)).cast("int").alias("k_used"), "avg_rel_error")


def lost_deltas(classified: DataFrame, counted: DataFrame) -> DataFrame:
    """``collector_id, interval_start, width, fault`` of the deltas that can be built
    anew: their collector logged items in the interval, and the delta is ``missing``
    or, with an invalid row, ``damaged``.

    A collector owes a delta of every width of which it ever sent a valid row.
    ``classified`` is as from :func:`classify_deltas`, ``counted`` as from
    :func:`items_by_interval`."""
    delta = ["collector_id", "interval_start", "width"]
    widths = classified.where("reason is null").select("collector_id", "width").distinct()
    owed = counted.select("collector_id", "interval_start").distinct().join(widths, "collector_id")
    sent = classified.groupBy(*delta).agg(F.max(F.col("reason").isNotNull()).alias("damaged"))
    fault = F.when(F.col("damaged").isNull(), "missing").when(F.col("damaged"), "damaged")
    return owed.join(sent, delta, "left").select(*delta, fault.alias("fault")).where("fault is not null")


def items_by_interval(items: DataFrame) -> DataFrame:
    """``collector_id, interval_start, item, n``: how often each collector logged each
    item, by the full five minutes that hold its time.  NULL items and times count
    nowhere."""
    start = F.timestamp_seconds(F.floor(F.unix_seconds("received_at") / INTERVAL_SECONDS) * INTERVAL_SECONDS)
    known = items.where("item is not null and received_at is not null")
    return known.groupBy("collector_id", start.alias("interval_start"), "item").agg(F.count(F.lit(1)).alias("n"))


def completed_deltas(classified: DataFrame, lost: DataFrame, counted: DataFrame, draws: DataFrame) -> DataFrame:
    """The valid rows of all deltas but the ``lost`` ones, and these built anew from the
    items counted: the columns of a delta and ``rebuilt``.

    A rebuilt delta has the sketch rows of which its collector ever sent a valid cell
    in that width."""
    delta = ["collector_id", "interval_start", "width"]
    valid = classified.where("reason is null").drop("reason")
    rows = valid.select("collector_id", "width", "row_idx").distinct()
    rows = rows.join(F.broadcast(draws.withColumnRenamed("draw_id", "row_idx")), "row_idx")
    asked = counted.join(lost.select(*delta), ["collector_id", "interval_start"]).join(rows, ["collector_id", "width"])
    bucket = column_hash(F.col("item"), F.col("a1"), F.col("b1"), F.col("width")).cast("int")
    sign = F.when(column_hash(F.col("item"), F.col("a2"), F.col("b2"), 2) == 0, -1).otherwise(1)
    rebuilt = asked.groupBy(*delta, "row_idx", bucket.alias("bucket")).agg(F.sum(sign * F.col("n")).alias("counter"), F.sum("n").alias("mass"))
    kept = valid.join(lost, delta, "left_anti").select(*rebuilt.columns, F.lit(False).alias("rebuilt"))
    return kept.unionByName(rebuilt.withColumn("rebuilt", F.lit(True)))


def collector_audit(deltas: DataFrame) -> DataFrame:
    """Per collector: ``widths`` (ascending), ``n_intervals``, ``n_rows``,
    ``n_repeated_rows`` (rows minus distinct rows) and ``n_corrupt`` (distinct
    rows with a bucket outside the row).  Every step is a partial aggregate,
    so a collector with a third of all rows is folded map-side first."""
    copies = deltas.groupBy(*DELTA_KEY).agg(F.count(F.lit(1)).alias("copies"))
    per_interval = copies.groupBy("collector_id", "interval_start").agg(
        F.sum("copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.count_if(~bucket_in_row()).alias("n_corrupt"),
    )
    audit = per_interval.groupBy("collector_id").agg(
        F.count(F.lit(1)).alias("n_intervals"),
        F.sum("n_rows").alias("n_rows"),
        F.sum(F.col("n_rows") - F.col("n_distinct")).alias("n_repeated_rows"),
        F.sum("n_corrupt").alias("n_corrupt"),
    )
    widths = (
        copies.select("collector_id", "width")
        .distinct()
        .groupBy("collector_id")
        .agg(F.array_sort(F.collect_list("width")).alias("widths"))
    )
    return audit.join(widths, "collector_id").select(
        "collector_id", "widths", "n_intervals", "n_rows", "n_repeated_rows", "n_corrupt"
    )
