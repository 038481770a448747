"""Operators over network-flow records (batch or streaming DataFrames).

Raw records are the thirty positional string columns of a flow export
(``_c0`` .. ``_c29``).  ``typed_flows`` turns the four used fields into typed
columns; every windowed aggregate below works on its output and accepts a
batch or a streaming DataFrame alike.

Windows are event-time windows from ``F.window``: epoch aligned, start
inclusive, end exclusive.  Aggregates shuffle on the window (and pair) keys
after map-side partial aggregation, so a hot address (one NAT address sends a
tenth of all flows) does not pile up in one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from quarry.functions.records import address
from quarry.functions.times import digits, parse_digits, parse_epoch_millis, parse_export_time

MINUTE = "60 seconds"
TWO_MINUTES = "120 seconds"


#: The fields of raw records that ``typed_flows`` reads.
TYPED_FIELDS = ["_c0", "_c3", "_c9", "_c10", "_c15"]


def typed_flows(records: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """``record_seq, event_time, src, dst, octets`` for rows with a readable
    start time (``_c3``: 1 to 15 digits, epoch milliseconds)."""
    return (records.select(
        *keep,
        F.col("_c0").alias("record_seq"),
        parse_epoch_millis("_c3").alias("event_time"),
        address("_c9").alias("src"),
        address("_c10").alias("dst"),
        parse_digits("_c15", 18).alias("octets"),
    ).where(F.col("event_time").isNotNull()))


def invalid_flow_records(records: DataFrame) -> DataFrame:
    """Records whose start time cannot be read, kept as given for review."""
    return (records.where(digits("_c3", 15).isNull())
            .select(F.col("_c0").alias("record_seq"), F.col("_c3").alias("raw_start")))


def mean_octets(col: str = "octets") -> Column:
    """Mean of the readable octets, null when there are none.

    The sum is exact (DECIMAL(38,0)) before the division: single values reach
    18 digits, where a running double sum would drop low-order digits.
    """
    known = F.count(col)
    total = F.sum(F.col(col).cast("decimal(38,0)")).cast("double")
    return F.when(known > 0, total / known.cast("double"))


def _flatten(df: DataFrame, *rest: str) -> DataFrame:
    return df.select(F.col("window.start").alias("window_start"),
                     F.col("window.end").alias("window_end"), *rest)


def window_col(size: str = MINUTE, slide: str | None = None, time_col: str = "event_time") -> Column:
    return F.window(time_col, size, slide) if slide else F.window(time_col, size)


#: Optional column of flows that arrive in order: windows ending by this time
#: were closed when the flow arrived, so it no longer counts in them.
CLOSED_UNTIL = "closed_until"


def _by_window(flows: DataFrame, size: str, slide: str | None, *keys: str) -> GroupedData:
    """Flows grouped by the windows they count in, and by ``keys``."""
    window = window_col(size, slide)
    if CLOSED_UNTIL not in flows.columns:
        return flows.groupBy(window.alias("window"), *keys)
    still_open = F.coalesce(F.col("window.end") > F.col(CLOSED_UNTIL), F.lit(True))
    return flows.withColumn("window", window).where(still_open).groupBy("window", *keys)


def window_flow_counts(flows: DataFrame, size: str = MINUTE, slide: str | None = None) -> DataFrame:
    """``window_start, window_end, flows`` per event-time window."""
    agg = _by_window(flows, size, slide).agg(
        F.count(F.lit(1)).alias("flows"))
    return _flatten(agg, "flows")


def window_avg_octets(flows: DataFrame, size: str = MINUTE, slide: str | None = None) -> DataFrame:
    """Mean of the readable octets per window (null when none are readable)."""
    agg = _by_window(flows, size, slide).agg(
        mean_octets().alias("avg_octets"))
    return _flatten(agg, "avg_octets")


def window_max_octets(flows: DataFrame, size: str = MINUTE, slide: str | None = None,
                      lexicographic: bool = False) -> DataFrame:
    """Greatest octets per window, numerically or (optionally) as text.

    The text comparison reproduces a string maximum ('900' beats '1500') but
    compares only readable values written without leading zeros.
    """
    value = F.col("octets").cast("string") if lexicographic else F.col("octets")
    agg = _by_window(flows, size, slide).agg(
        F.max(value).alias("max_octets"))
    return _flatten(agg, "max_octets")


def window_octet_stats(flows: DataFrame, size: str = MINUTE, slide: str | None = None) -> DataFrame:
    """Flows, mean and maximum octets per window in one aggregation."""
    agg = _by_window(flows, size, slide).agg(
        F.count(F.lit(1)).alias("flows"),
        mean_octets().alias("avg_octets"),
        F.max("octets").alias("max_octets"))
    return _flatten(agg, "flows", "avg_octets", "max_octets")


def addressed(flows: DataFrame) -> DataFrame:
    """Flows with both a source and a destination address."""
    return flows.where(F.col("src").isNotNull() & F.col("dst").isNotNull())


def window_pair_counts(flows: DataFrame, size: str = TWO_MINUTES,
                       slide: str | None = MINUTE) -> DataFrame:
    """Flows per directed (src, dst) pair and window.

    The filter also looks at the event time, which keeps it above a stream's
    watermark: flows without an address still move the watermark on.
    """
    complete = F.when(F.col("event_time").isNotNull(),
                      F.col("src").isNotNull() & F.col("dst").isNotNull())
    agg = (_by_window(flows.where(complete), size, slide, "src", "dst")
           .agg(F.count(F.lit(1)).alias("flows")))
    return _flatten(agg, "src", "dst", "flows")


def repeated_pairs(flows: DataFrame, size: str = TWO_MINUTES, slide: str | None = MINUTE,
                   min_count: int = 2) -> DataFrame:
    """Directed pairs seen at least ``min_count`` times in a window."""
    counts = window_pair_counts(flows, size, slide)
    return (counts.where(F.col("flows") >= min_count)
            .select("window_start", "window_end", "src", "dst"))


def pair_totals(flows: DataFrame) -> DataFrame:
    """Flows per directed (src, dst) pair over all time."""
    return addressed(flows).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("flows"))


def top_talker_pairs(flows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pairs with the most flows (flows desc, src, dst asc)."""
    return (pair_totals(flows)
            .orderBy(F.desc("flows"), F.asc("src"), F.asc("dst")).limit(k))


def late_flow_records(records: DataFrame, min_lateness_seconds: float = 600) -> DataFrame:
    """Records exported more than ``min_lateness_seconds`` after their start."""
    typed = typed_flows(records, keep=["_c1"]).withColumn(
        "export_time", parse_export_time("_c1"))
    lateness = (F.unix_micros("export_time") - F.unix_micros("event_time")) / F.lit(1e6)
    return (typed.where(F.col("export_time").isNotNull())
            .select("record_seq", "event_time", "export_time",
                    lateness.alias("lateness_seconds"))
            .where(F.col("lateness_seconds") > min_lateness_seconds))


def source_hour_octets(flows: DataFrame) -> DataFrame:
    """Flows and total readable octets per source address and UTC hour.

    The hour is an epoch-aligned one-hour window.  A hot source (a NAT
    address) is summed map-side before the shuffle on (hour, source).
    Octets are summed as DECIMAL(38,0): single values reach 18 digits, so a
    BIGINT sum could overflow.
    """
    agg = (flows.where(F.col("src").isNotNull())
           .groupBy(F.window("event_time", "1 hour").alias("window"), "src")
           .agg(F.count(F.lit(1)).alias("flows"),
                F.sum(F.col("octets").cast("decimal(38,0)")).alias("octets")))
    return agg.select(F.col("window.start").alias("hour_start"), "src", "flows", "octets")


def arrival_steps(flows: DataFrame, minute_col: str, delay: str, rows_per_step: int,
                  least_steps: int) -> DataFrame:
    """Cut the arrival minutes of flows into consecutive steps of about equal size.

    One row per minute: ``minute_col``, its ``step`` (from 0), its ``flows`` and
    ``closed_until``, the watermark that the minutes before it leave: their greatest
    event time minus ``delay``.  Steps hold whole minutes and at most about ``rows_per_step`` rows,
    and there are ``least_steps`` or more where the minutes allow it.  The running
    sums go over one row per minute.
    """
    before = Window.orderBy(minute_col).rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("flows").over(Window.partitionBy())
    steps = F.greatest(F.lit(least_steps), F.ceil(total / F.lit(rows_per_step)))
    done = F.coalesce(F.sum("flows").over(before), F.lit(0))
    return (flows.groupBy(minute_col).agg(F.max("event_time").alias("_max"), F.count(F.lit(1)).alias("flows"))
            .select(minute_col, F.floor(done * steps / total).cast("bigint").alias("step"), "flows",
                    (F.max("_max").over(before) - F.expr(f"INTERVAL {delay}")).alias(CLOSED_UNTIL)))


def late_flow_share(records: DataFrame, delay_seconds: int = 600) -> DataFrame:
    """Per export minute, how many records a watermark would drop.

    Records arrive by export minute (``_c1``); the watermark in force for
    minute m is the greatest start time of the earlier minutes minus
    ``delay_seconds``.  A record counts as dropped when its one-minute window
    ends at or before that watermark.  Columns: ``export_minute, records,
    dropped, dropped_share``.  The running maximum runs over one row per
    minute; the per-minute table is joined back to the records.
    """
    minute = F.timestamp_seconds(F.floor(F.unix_seconds(parse_export_time("_c1")) / 60) * 60)
    timed = (typed_flows(records, keep=["_c1"]).withColumn("export_minute", minute)
             .where(F.col("export_minute").isNotNull()))
    per_minute = timed.groupBy("export_minute").agg(F.max("event_time").alias("_max"))
    before = Window.orderBy("export_minute").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_minute.select(
        "export_minute",
        (F.max("_max").over(before) - F.make_dt_interval(secs=F.lit(delay_seconds)))
        .alias("_wm"))
    ends = timed.select("export_minute", window_col().end.alias("_end"))
    dropped = F.coalesce(F.col("_end") <= F.col("_wm"), F.lit(False))
    return (ends.join(marks, "export_minute")
            .groupBy("export_minute")
            .agg(F.count(F.lit(1)).alias("records"), F.count_if(dropped).alias("dropped"))
            .withColumn("dropped_share", F.col("dropped") / F.col("records")))


def minute_octets(flows: DataFrame) -> DataFrame:
    """``window_start, octets``: the readable octets of each minute, 0 where none are."""
    total = F.coalesce(F.sum(F.col("octets").cast("decimal(38,0)")), F.lit(0)).cast("decimal(38,0)")
    return (flows.groupBy(window_col().alias("window")).agg(total.alias("octets"))
            .select(F.col("window.start").alias("window_start"), "octets"))


#: Minutes that one task compares with those before them.
SPIKE_MINUTES = 1440


def octet_spikes(totals: DataFrame, history_minutes: int = 60, least_minutes: int = 10,
                 deviations: float = 3.0) -> DataFrame:
    """Minutes with far more octets than those shortly before.

    ``totals`` has one row per minute with traffic (``window_start, octets``).
    A minute is compared with the minutes present among the ``history_minutes``
    before it, if they are at least ``least_minutes``: it is a spike above their
    mean plus ``deviations`` standard deviations.

    Each day is judged by a task of its own, which also gets the last minutes of
    the day before.
    """
    minute = (F.unix_seconds("window_start") / 60).cast("bigint")
    day = lambda m: F.floor(m / SPIKE_MINUTES)
    days = F.array_distinct(F.array(day(minute), day(minute + history_minutes)))
    dealt = totals.select("window_start", "octets", minute.alias("minute"), F.explode(days).alias("day"))
    before = Window.partitionBy("day").orderBy("minute").rangeBetween(-history_minutes, -1)
    count, value = F.count(F.lit(1)).over(before), F.col("octets").cast("double")
    judged = dealt.select(
        "window_start", (F.col("window_start") + F.expr("INTERVAL 1 MINUTE")).alias("window_end"), "octets",
        F.avg(value).over(before).alias("baseline_avg"), F.stddev_pop(value).over(before).alias("baseline_stddev"),
        count.alias("minutes"), (F.col("day") == day(F.col("minute"))).alias("own"))
    return (judged.where(F.col("own") & (F.col("minutes") >= least_minutes)
                         & (F.col("octets").cast("double") > F.col("baseline_avg") + deviations * F.col("baseline_stddev")))
            .drop("minutes", "own"))


BILLING_SECONDS = 300
INTERVALS_PER_DAY = 86400 // BILLING_SECONDS


def interface_billing_rates(records: DataFrame, percentile: int = 95) -> DataFrame:
    """Daily percentile of each router interface's traffic rate, in bits per second.

    Every record counts once, however often it was sent.  Its octets belong to the
    five-minute interval in which the flow began; intervals without traffic count
    as zero.  Columns: ``interface, day`` (UTC), ``in_bps``, ``out_bps`` and
    ``billed_bps``, the greater of the two.
    """
    flows = (records.select("_c0", "_c3", "_c12", "_c13", "_c15").dropDuplicates(["_c0"])
             .select(parse_digits("_c3", 15).alias("ms"), parse_digits("_c15", 18).cast("decimal(38,0)").alias("octets"),
                     address("_c12").alias("input"), address("_c13").alias("output"))
             .where(F.col("ms").isNotNull() & F.col("octets").isNotNull()))
    zero = F.lit(0).cast("decimal(38,0)")
    end = lambda name, into, out: F.struct(F.col(name).alias("interface"), into.alias("into"), out.alias("out"))
    interval = F.floor(F.col("ms") / (1000 * BILLING_SECONDS))
    traffic = (flows.select(interval.alias("interval"), F.explode(F.array(end("input", F.col("octets"), zero), end("output", zero, F.col("octets")))).alias("x"))
               .select("interval", "x.*").where(F.col("interface").isNotNull())
               .groupBy("interface", "interval").agg(F.sum("into").alias("into"), F.sum("out").alias("out")))
    # The rank counted from the busiest interval; a day has at most 288 of them.
    above = INTERVALS_PER_DAY - math.ceil(INTERVALS_PER_DAY * percentile / 100)

    def rate(name: str) -> Column:
        busiest = F.sort_array(F.collect_list(F.col(name).cast("double")), asc=False)
        return F.coalesce(F.get(busiest, F.lit(above)), F.lit(0.0)) * 8 / BILLING_SECONDS

    day = F.date_from_unix_date(F.floor(F.col("interval") / INTERVALS_PER_DAY).cast("int"))
    return (traffic.groupBy("interface", day.alias("day")).agg(rate("into").alias("in_bps"), rate("out").alias("out_bps"))
            .withColumn("billed_bps", F.greatest("in_bps", "out_bps")))


def minute_contacts(flows: DataFrame) -> DataFrame:
    """``src, dst, minute`` (epoch minutes): who contacted whom in which minute."""
    minute = F.floor(F.unix_seconds("event_time") / 60).cast("bigint")
    return addressed(flows).select("src", "dst", minute.alias("minute")).distinct()


def scan_alerts(contacts: DataFrame, min_destinations: int = 20, minutes: int = 10) -> DataFrame:
    """Sources that contact many different destinations within some minutes.

    ``contacts`` is what ``minute_contacts`` returns, repeated rows allowed.  Windows
    are ``minutes`` long and start every minute.  Columns: ``window_start,
    window_end, src, destinations``.

    A contact lies in the windows that start up to ``minutes - 1`` before it, less
    those that an earlier contact of the same pair lies in already.  So each contact
    only tells where its destination starts and stops counting, and running sums of
    that, one row per source and minute, give exact counts of distinct destinations.
    """
    pair = Window.partitionBy("src", "dst").orderBy("minute")
    begins = F.greatest(F.col("minute") - (minutes - 1), F.lag("minute").over(pair) + 1)
    changes = (contacts.distinct().select("src", begins.alias("begins"), (F.col("minute") + 1).alias("ends"))
               .select("src", F.explode(F.array(F.struct(F.col("begins").alias("start"), F.lit(1).alias("change")),
                                                F.struct(F.col("ends").alias("start"), F.lit(-1).alias("change")))).alias("x"))
               .groupBy("src", "x.start").agg(F.sum("x.change").alias("change")))
    source = Window.partitionBy("src").orderBy("start")
    # Nobody counts for longer than ``minutes`` without a change, so gaps stay short.
    steady = (changes.select("src", "start", F.sum("change").over(source).alias("destinations"), F.lead("start").over(source).alias("next"))
              .where(F.col("destinations") >= min_destinations))
    return (steady.select("src", "destinations", F.explode(F.sequence("start", F.col("next") - 1)).alias("start"))
            .select(F.timestamp_seconds(F.col("start") * 60).alias("window_start"),
                    F.timestamp_seconds((F.col("start") + minutes) * 60).alias("window_end"), "src", "destinations"))
