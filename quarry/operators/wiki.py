"""Operators over wiki pages and their revisions.

Pages are nested rows: ``id``, ``title`` and an array ``revision`` of structs
(``id``, ``timestamp``, ``contributor{id, username, ip}``, ``minor``,
``text``).  The same shape comes from the stored page table and from parsed
XML dumps.  A page can carry many revisions and one page row can be stored
more than once; duplicate page rows are copies.

Per-page work (counting minor edits, picking the latest revision) is done on
the revision array inside each row, with no shuffle.  Per-contributor work
shuffles on the contributor id after map-side partial aggregation, which
absorbs very active accounts (a bot can own a large share of all edits).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.text import count_occurrences, is_blank, lines_of
from quarry.functions.times import parse_iso_utc, utc_month
from quarry.sources.sinks import materialize

LINK_NEEDLE = "http"


def _page_col(prefix: str, name: str) -> Column:
    return F.col(f"{prefix}{name}")


def _has(element: T.StructType, path: str) -> bool:
    head, _, rest = path.partition(".")
    if head not in element.names:
        return False
    if not rest:
        return True
    child = element[head].dataType
    return isinstance(child, T.StructType) and rest in child.names


def _field(r: Column, element: T.StructType, path: str, dtype: str) -> Column:
    """A revision field, or a typed null when the read schema left it out."""
    if not _has(element, path):
        return F.lit(None).cast(dtype)
    col = r
    for part in path.split("."):
        col = col[part]
    return col


def _revision_type(pages: DataFrame, prefix: str) -> T.StructType:
    schema = pages.schema
    if prefix:
        schema = schema[prefix.rstrip(".")].dataType
    return schema["revision"].dataType.elementType


def flatten_revisions(pages: DataFrame, page_struct: str | None = None,
                      keep: Iterable[str] = ()) -> DataFrame:
    """One row per revision with typed columns.

    Columns: ``page_id, title, revision_id, revision_ts, raw_timestamp,
    contributor_id, username, ip, is_minor, text`` plus ``keep``.
    ``revision_ts`` is null unless the timestamp is exactly
    ``YYYY-MM-DDTHH:MM:SSZ`` and names a real instant; an empty text is null.
    With ``page_struct`` the page fields are read from that struct column.
    Fields missing from a narrowed read schema come out as nulls.
    """
    prefix = f"{page_struct}." if page_struct else ""
    element = _revision_type(pages, prefix)
    keep = list(keep)
    exploded = pages.select(
        *keep,
        _page_col(prefix, "id").alias("page_id"),
        _page_col(prefix, "title").alias("title"),
        F.explode(_page_col(prefix, "revision")).alias("r"),
    )
    return exploded.select(*keep, "page_id", "title", *revision_columns(F.col("r"), element))


def revision_columns(r: Column, element: T.StructType) -> list[Column]:
    """Typed columns of one revision struct ``r`` whose type is ``element``."""
    timestamp = _field(r, element, "timestamp", "string")
    minor = _field(r, element, "minor", "string")
    return [
        _field(r, element, "id", "bigint").alias("revision_id"),
        parse_iso_utc(timestamp).alias("revision_ts"),
        timestamp.alias("raw_timestamp"),
        _field(r, element, "contributor.id", "bigint").alias("contributor_id"),
        _field(r, element, "contributor.username", "string").alias("username"),
        _field(r, element, "contributor.ip", "string").alias("ip"),
        minor.isNotNull().alias("is_minor"),
        F.nullif(_field(r, element, "text", "string"), F.lit("")).alias("text"),
    ]


def refreshed_pages(stored: DataFrame, newer: DataFrame, position_col: str) -> DataFrame:
    """``stored`` pages with those of ``newer`` in place of the same id, and its new ones.

    A page is replaced as a whole, with all revisions.  If ``newer`` repeats an
    id, the page last by ``position_col`` counts; stored rows of one id are copies.
    """
    columns = ["id", "title", "revision"]
    page = F.struct(*columns)
    place = newer.select(F.struct(position_col).alias("place")).schema["place"].dataType
    both = (newer.select(page.alias("page"), F.struct(position_col).alias("place"))
            .unionByName(stored.select(page.alias("page"), F.lit(None).cast(place).alias("place"))))
    # A missing place ranks below all others.
    return (both.where(F.col("page.id").isNotNull()).groupBy("page.id")
            .agg(F.max_by("page", F.struct(F.col("place").isNotNull(), "place")).alias("page")).select("page.*"))


FLAT_COLUMNS = ["page_id", "title", "revision_id", "revision_ts", "contributor_id",
                "username", "ip", "is_minor", "text"]


def minor_revision_count(pages: DataFrame, revision_col: str = "revision") -> DataFrame:
    """``n``: revisions whose ``minor`` is present, over all page rows."""
    per_row = F.array_size(F.filter(F.col(revision_col), lambda r: r["minor"].isNotNull()))
    return pages.agg(F.coalesce(F.sum(per_row), F.lit(0)).cast("bigint").alias("n"))


def latest_revisions(pages: DataFrame, page_struct: str | None = None) -> DataFrame:
    """The latest revision of every distinct page id.

    Latest means greatest strict timestamp, unreadable ones ranking lowest,
    ties broken by the greatest revision id.  The choice within a page row is
    an array expression, and so is the count of links in the chosen text: no
    text leaves its row.  Copies of a page row then collapse in one shuffle on
    the page id with map-side partial aggregation.

    Columns: ``page_id, title, revision_id, revision_ts, contributor_id,
    is_minor, link_count`` (null without a text).
    """
    prefix = f"{page_struct}." if page_struct else ""
    element = _revision_type(pages, prefix)

    def key(r: Column) -> Column:
        return F.struct(
            parse_iso_utc(_field(r, element, "timestamp", "string")).alias("ts"),
            _field(r, element, "id", "bigint").alias("rid"),
            _field(r, element, "contributor.id", "bigint").alias("cid"),
            _field(r, element, "minor", "string").isNotNull().alias("minor"),
            F.nullif(_field(r, element, "text", "string"), F.lit("")).alias("text"),
        )

    def summary(r: Column) -> Column:
        return F.struct(r["ts"].alias("ts"), r["rid"].alias("rid"), r["cid"].alias("cid"),
                        r["minor"].alias("minor"),
                        count_occurrences(r["text"], LINK_NEEDLE).alias("links"))

    # The one-element array lets ``summary`` use the chosen revision without
    # choosing it again for every field.
    latest = F.array(F.array_max(F.transform(_page_col(prefix, "revision"), key)))
    per_row = pages.select(
        _page_col(prefix, "id").alias("page_id"),
        F.struct(
            F.transform(latest, summary)[0].alias("rev"),
            _page_col(prefix, "title").alias("title"),
        ).alias("best"),
    ).where(F.col("page_id").isNotNull())
    best = per_row.groupBy("page_id").agg(F.max("best").alias("best"))
    return best.select(
        "page_id",
        F.col("best.title").alias("title"),
        F.col("best.rev.rid").alias("revision_id"),
        F.col("best.rev.ts").alias("revision_ts"),
        F.col("best.rev.cid").alias("contributor_id"),
        F.col("best.rev.minor").alias("is_minor"),
        F.col("best.rev.links").alias("link_count"),
    )


def latest_texts(pages: DataFrame) -> DataFrame:
    """``page_id, title, text``: the text of every page's latest revision, where it has one."""
    def key(r: Column) -> Column:
        return F.struct(parse_iso_utc(r["timestamp"]), r["id"], F.nullif(r["text"], F.lit("")).alias("text"))

    latest = F.array_max(F.transform("revision", key))
    return (pages.select(F.col("id").alias("page_id"), F.struct(latest.alias("revision"), "title").alias("best"))
            .groupBy("page_id").agg(F.max("best").alias("best"))
            .select("page_id", "best.title", "best.revision.text").where(F.col("text").isNotNull()))


def with_link_count(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds ``link_count``: non-overlapping, case-sensitive ``http`` matches."""
    return df.withColumn("link_count", count_occurrences(text_col, LINK_NEEDLE))


def pages_with_few_links(latest: DataFrame, max_links: int = 5) -> DataFrame:
    """Pages whose latest text has at most ``max_links`` links (text required)."""
    return (latest.where(F.col("link_count") <= max_links)
            .select("page_id", "title", "link_count"))


def link_count_histogram(latest: DataFrame) -> DataFrame:
    """Number of pages per link count of their latest revision text."""
    return (latest.where(F.col("link_count").isNotNull())
            .groupBy("link_count").agg(F.count(F.lit(1)).alias("pages")))


def registered(revisions: DataFrame) -> DataFrame:
    """Revisions with a contributor id (anonymous and deleted ones drop out)."""
    return revisions.where(F.col("contributor_id").isNotNull())


def contributor_counts(revisions: DataFrame) -> DataFrame:
    """``contributor_id, n_revisions`` over registered revisions."""
    return (registered(revisions).groupBy("contributor_id")
            .agg(F.count(F.lit(1)).alias("n_revisions")))


def repeat_contributors(revisions: DataFrame, min_revisions: int = 2) -> DataFrame:
    """Contributors with at least ``min_revisions`` revisions, repeats counted."""
    return contributor_counts(revisions).where(F.col("n_revisions") >= min_revisions)


def revisions_of_repeat_contributors(revisions: DataFrame, min_revisions: int = 2) -> DataFrame:
    """Every registered revision whose contributor qualifies, repeats kept.

    A left-semi join against the qualifying ids: adaptive execution
    broadcasts that side when its measured size is small and otherwise
    splits skewed contributor partitions of a sort-merge join.
    """
    ids = repeat_contributors(revisions, min_revisions).select("contributor_id")
    return registered(revisions).join(ids, "contributor_id", "left_semi")


def repeat_contributor_timeline(revisions: DataFrame, work_dir: str,
                                min_revisions: int = 2) -> DataFrame:
    """Distinct ``contributor_id, revision_id, revision_ts`` of contributors
    with at least ``min_revisions`` revisions, repeats counted.

    Repeats are counted away first, on the whole triple, so a very active
    account is spread over all tasks.  The counts are stored once under
    ``work_dir``; they tell who qualifies and hold the rows to return.
    """
    triple = ["contributor_id", "revision_id", "revision_ts"]
    counted = materialize(registered(revisions).groupBy(*triple)
                          .agg(F.count(F.lit(1)).alias("n")), f"{work_dir}/counted")
    ids = (counted.groupBy("contributor_id").agg(F.sum("n").alias("n"))
           .where(F.col("n") >= min_revisions).select("contributor_id"))
    return counted.join(ids, "contributor_id", "left_semi").select(*triple)


def contributor_history_order() -> list[Column]:
    """Contributor ascending, newest first (unreadable times last), then id."""
    return [F.asc("contributor_id"), F.desc_nulls_last("revision_ts"),
            F.desc("revision_id")]


def contributor_revision_counts(revisions: DataFrame) -> DataFrame:
    """Per registered contributor: revisions, minor revisions, first/last time."""
    return (registered(revisions).groupBy("contributor_id").agg(
        F.count(F.lit(1)).alias("n_revisions"),
        F.count_if(F.col("is_minor")).alias("n_minor"),
        F.min("revision_ts").alias("first_ts"),
        F.max("revision_ts").alias("last_ts"),
    ))


def anonymous_edit_counts(pages: DataFrame) -> DataFrame:
    """Anonymous revisions (contributor present, no id, an ip) per address."""
    r = F.col("r")
    anon = (pages.select(F.explode("revision").alias("r"))
            .where(r["contributor"].isNotNull() & r["contributor"]["id"].isNull()
                   & r["contributor"]["ip"].isNotNull())
            .select(r["contributor"]["ip"].alias("ip")))
    return anon.groupBy("ip").agg(F.count(F.lit(1)).alias("n_revisions"))


def unparsable_revision_times(revisions: DataFrame) -> DataFrame:
    """Revisions whose timestamp is missing or not a strict UTC time."""
    return (revisions.where(F.col("revision_ts").isNull())
            .select("page_id", "revision_id", "raw_timestamp"))


def newest_revisions(revisions: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` newest distinct (page, revision, time) triples."""
    return (revisions.where(F.col("revision_ts").isNotNull())
            .select("page_id", "revision_id", "revision_ts").distinct()
            .orderBy(F.desc("revision_ts"), F.desc("revision_id"), F.desc("page_id")).limit(k))


def revisions_per_month(revisions: DataFrame) -> DataFrame:
    """Revisions and minor revisions per UTC calendar month of edit time."""
    return (revisions.where(F.col("revision_ts").isNotNull())
            .groupBy(utc_month("revision_ts").alias("month"))
            .agg(F.count(F.lit(1)).alias("revisions"),
                 F.count_if(F.col("is_minor")).alias("minor_revisions")))


# Host part of an http or https link: letters, digits, dots and hyphens
# after the scheme.
LINK_HOST_PATTERN = "https?://([A-Za-z0-9.-]+)"


def link_hosts(revisions: DataFrame) -> DataFrame:
    """Links and linking pages per host named in revision texts.

    ``host`` is lower-cased.  Counted per (host, page) first, so a host
    linked from everywhere is reduced map-side before the second shuffle.
    """
    hosts = revisions.select(
        "page_id",
        F.explode(F.regexp_extract_all(F.col("text"), F.lit(LINK_HOST_PATTERN), 1)).alias("h"))
    per_page = (hosts.select("page_id", F.lower("h").alias("host"))
                .groupBy("host", "page_id").agg(F.count(F.lit(1)).alias("_n")))
    return per_page.groupBy("host").agg(F.sum("_n").cast("bigint").alias("links"),
                                        F.count(F.lit(1)).alias("pages"))


def editor_retention(revisions: DataFrame) -> DataFrame:
    """How many contributors who began in one month were active in each later one.

    Columns: ``cohort_month, months_since, active_editors, cohort_size``.  An
    account's months are gathered before the shuffle, so one that edits all the
    time counts no more than its months.
    """
    months = (registered(revisions).where(F.col("revision_ts").isNotNull())
              .groupBy("contributor_id").agg(F.collect_set(utc_month("revision_ts")).alias("months"))
              .select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month")))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    active = (months.groupBy("cohort_month", since.cast("bigint").alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_editors")))
    # One row per cohort and month is left; all of a cohort are active in its first.
    return active.withColumn("cohort_size", F.max("active_editors").over(Window.partitionBy("cohort_month")))


def _ordered_history(**content: Callable[[Column], Column]) -> Column:
    """A page's revisions as an array in order of time, id and position.

    Revisions without an id or a readable time are left out; ``content`` names
    further fields and how to take them from a revision.
    """
    def entry(r: Column, position: Column) -> Column:
        return F.struct(parse_iso_utc(r["timestamp"]).alias("revision_ts"), r["id"].alias("revision_id"), position.alias("position"),
                        r["contributor"]["id"].alias("contributor_id"), *[take(r).alias(name) for name, take in content.items()])

    return F.array_sort(F.filter(F.transform("revision", entry), lambda e: e["revision_ts"].isNotNull() & e["revision_id"].isNotNull()))


def page_histories(pages: DataFrame) -> DataFrame:
    """``page_id, history``: each page's revisions in order of time, id and position.

    Revisions without an id or a readable time are left out.  A text is held as a
    digest (null without any), so even a long history is small; copies of a page
    collapse into one.
    """
    history = _ordered_history(digest=lambda r: F.sha2(F.nullif(r["text"], F.lit("")), 256))
    return (pages.select(F.col("id").alias("page_id"), history.alias("history"))
            .groupBy("page_id").agg(F.any_value("history").alias("history")))


def page_reverts(histories: DataFrame) -> DataFrame:
    """Revisions that restore an earlier text of their page, and how many they undid.

    Each revision is compared only with the last one before it of the same text,
    so a long history takes no more than sorting.
    """
    revisions = (histories.select("page_id", F.posexplode("history").alias("at", "r"))
                 .select("page_id", "at", "r.*").where(F.col("digest").isNotNull()))
    same_text = Window.partitionBy("page_id", "digest").orderBy("at")
    undone = F.col("at") - F.lag("at").over(same_text) - 1
    return (revisions.select("page_id", "revision_id", "revision_ts", "contributor_id",
                             F.lag("revision_id").over(same_text).alias("restored_revision_id"),
                             undone.cast("bigint").alias("undone_revisions"))
            .where(F.col("undone_revisions") > 0))


def text_authorship(pages: DataFrame) -> DataFrame:
    """Who first wrote the lines of each page's current text.

    Every line that is not blank is credited to the page's first revision that
    has exactly this line.  Columns: ``page_id, contributor_id`` (null for all
    editors without an account together), ``lines`` and ``chars``.

    A revision can be a line's first only if the revision before lacks the line.
    Only such lines of the current text leave the page's row, so the shuffle
    grows with the current texts and not with whole histories.  Copies of a page
    fall together: they give the same lines at the same places.
    """
    history = pages.select(F.col("id").alias("page_id"), _ordered_history(text=lambda r: r["text"]).alias("history"))
    lines = lambda text: F.coalesce(lines_of(text), F.array().cast("array<string>"))
    newest = F.get("history", F.size("history") - 1)
    current = history.select("page_id", "history", F.filter(lines(newest["text"]), lambda x: ~is_blank(x)).alias("current"))

    def introduced(r: Column, at: Column) -> Column:
        own = F.array_except(F.array_intersect(lines(r["text"]), F.col("current")), lines(F.get("history", at - 1)["text"]))
        author = F.struct(at.alias("at"), r["contributor_id"].alias("contributor_id"))
        return F.transform(own, lambda x: F.struct(x.alias("line"), author.alias("author"), F.lit(None).cast("int").alias("place")))

    nobody = F.lit(None).cast("struct<at:int,contributor_id:bigint>")
    places = F.transform("current", lambda x, at: F.struct(x.alias("line"), nobody.alias("author"), at.alias("place")))
    found = current.select("page_id", F.explode(F.concat(F.flatten(F.transform("history", introduced)), places)).alias("x")).select("page_id", "x.*")
    credited = found.groupBy("page_id", "line").agg(F.min("author").alias("author"), F.size(F.collect_set("place")).cast("bigint").alias("times"))
    return (credited.groupBy("page_id", F.col("author.contributor_id").alias("contributor_id"))
            .agg(F.sum("times").alias("lines"), F.sum(F.col("times") * F.length("line")).alias("chars")))


#: Groups of pages; the edits of each are judged by what all others taught.
PAGE_GROUPS = 10


def undone_edits(pages: DataFrame) -> DataFrame:
    """Every dated revision, whether it was undone, and the signs it gave when made.

    A revision was undone if a later one restored a text from before it.
    ``signs`` tell of its editor, size, pace and text, compared with earlier
    revisions of the page only.  Columns: ``page_id, revision_id, was_undone, signs``.
    """
    history = _ordered_history(digest=lambda r: F.sha2(F.nullif(r["text"], F.lit("")), 256), size=lambda r: F.coalesce(F.length(r["text"]), F.lit(0)),
                               is_minor=lambda r: r["minor"].isNotNull())
    revisions = (pages.select(F.col("id").alias("page_id"), history.alias("history")).groupBy("page_id").agg(F.any_value("history").alias("history"))
                 .select("page_id", F.posexplode("history").alias("at", "r")).select("page_id", "at", "r.*"))
    within = lambda *keys: Window.partitionBy("page_id", *keys).orderBy("at")
    placed = revisions.withColumn("restored", F.when(F.col("digest").isNotNull(), F.lag("at").over(within("digest"))))
    farthest = F.min("restored").over(within().rowsBetween(1, Window.unboundedFollowing))
    editor = (F.when(F.col("contributor_id").isNull(), "anonymous")
              .when(F.lag("at").over(within("contributor_id")).isNull(), "new to the page").otherwise("known to the page"))
    growth = F.round(F.log2((F.col("size") + 1) / (F.lag("size").over(within()) + 1)))
    pause = F.unix_seconds("revision_ts") - F.unix_seconds(F.lag("revision_ts").over(within()))
    sign = lambda name, value: F.concat(F.lit(name + " "), F.coalesce(value.cast("string"), F.lit("none")))
    signs = F.array(sign("editor", editor), sign("growth", F.greatest(F.lit(-4), F.least(F.lit(4), growth.cast("int")))),
                    sign("pause", F.floor(F.log10(pause + 1))), sign("restores", F.col("restored").isNotNull()), sign("minor", F.col("is_minor")))
    # The first revision has nothing to be compared with.
    signs = F.when(F.col("at") == 0, F.array(F.lit("first"))).otherwise(signs)
    return placed.select("page_id", "revision_id", F.coalesce(farthest < F.col("at"), F.lit(False)).alias("was_undone"), signs.alias("signs"))


def edit_undo_risk(edits: DataFrame) -> DataFrame:
    """How likely each edit is to be undone: ``page_id, revision_id, was_undone, risk``.

    ``edits`` is what ``undone_edits`` returns; it is read twice.  A naive Bayes model
    weighs each sign by how much more often undone edits show it than others.  Pages
    fall into groups, and a page is judged by the edits of the other groups alone, so
    nothing that happened to it later tells on it.  What is learnt are a few dozen
    counts for each group.  Without edits to learn from, the risk is a half.
    """
    edits = edits.withColumn("group", F.pmod(F.xxhash64("page_id"), F.lit(PAGE_GROUPS)).cast("int"))
    counts = (edits.select("group", "was_undone", F.explode(F.concat("signs", F.array(F.lit("any")))).alias("sign"))
              .groupBy("group", "sign").agg(F.count_if("was_undone").alias("undone"), F.count_if(~F.col("was_undone")).alias("stayed")))
    others = F.filter(F.sequence(F.lit(0), F.lit(PAGE_GROUPS - 1)), lambda g: g != F.col("group"))
    taught = (counts.select("sign", "undone", "stayed", F.explode(others).alias("group"))
              .groupBy("group", "sign").agg(F.sum("undone").alias("undone"), F.sum("stayed").alias("stayed")))
    odds = F.ln((F.col("undone") + 1) / (F.col("stayed") + 1))
    every = F.max(F.when(F.col("sign") == "any", odds)).over(Window.partitionBy("group"))
    weights = (taught.select("group", "sign", F.when(F.col("sign") == "any", odds).otherwise(odds - every).alias("weight"))
               .groupBy("group").agg(F.map_from_entries(F.collect_list(F.struct("sign", "weight"))).alias("weights")))
    # One row for each group of pages.
    judged = edits.join(F.broadcast(weights), "group", "left")
    total = F.aggregate(F.concat("signs", F.array(F.lit("any"))), F.lit(0.0),
                        lambda acc, sign: acc + F.coalesce(F.try_element_at("weights", sign), F.lit(0.0)))
    return judged.select("page_id", "revision_id", "was_undone", (1 / (1 + F.exp(-total))).alias("risk"))


SESSION_GAP_SECONDS = 3600


def contributor_sessions(revisions: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS,
                         work_dir: str | None = None,
                         bucket_seconds: int | None = None) -> DataFrame:
    """Editing sessions of registered contributors.

    A session is a maximal run of a contributor's revisions (readable times
    only, repeats included) in which each revision follows the previous one
    by at most ``gap_seconds``.  Columns: ``contributor_id, session_start,
    session_end, revisions``.

    A window over a contributor's whole history would put a prolific account
    (a bot can own an eighth of all edits) into one task.  Instead sessions
    are first found inside (contributor, time bucket) groups of
    ``gap_seconds`` width, then stitched across buckets using one summary row
    per non-empty bucket: a bucket whose first revision follows the previous
    bucket's last one closely enough continues that session.

    Buckets are ``bucket_seconds`` wide (default: the gap); any width gives
    the same sessions, and narrower buckets split an account that edits
    heavily within one hour over more tasks.  With ``work_dir`` the
    per-bucket numbering is stored once there, since both the stitching and
    the final grouping read it.
    """
    secs = F.unix_micros("revision_ts") / F.lit(1_000_000)
    rev = (registered(revisions).where(F.col("revision_ts").isNotNull())
           .select("contributor_id", "revision_ts", "revision_id",
                   F.floor(secs / (bucket_seconds or gap_seconds)).cast("bigint").alias("bucket")))
    in_bucket = Window.partitionBy("contributor_id", "bucket").orderBy("revision_ts", "revision_id")
    gap = F.unix_micros("revision_ts") - F.unix_micros(F.lag("revision_ts").over(in_bucket))
    starts = F.when(gap.isNull() | (gap > gap_seconds * 1_000_000), 1).otherwise(0)
    local = rev.withColumn("local", F.sum(starts).over(
        in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    if work_dir is not None:
        local = materialize(local, f"{work_dir}/local")
    # One row per non-empty (contributor, bucket): bounded by the dump's time
    # span in hours, not by the number of revisions.
    buckets = local.groupBy("contributor_id", "bucket").agg(
        F.min("revision_ts").alias("first_ts"), F.max("revision_ts").alias("last_ts"),
        F.max("local").alias("n_local"))
    across = Window.partitionBy("contributor_id").orderBy("bucket")
    prev_last = F.lag("last_ts").over(across)
    cont = F.when(prev_last.isNotNull()
                  & (F.unix_micros("first_ts") - F.unix_micros(prev_last)
                     <= gap_seconds * 1_000_000), 1).otherwise(0)
    buckets = buckets.withColumn("cont", cont).withColumn("started", F.col("n_local") - F.col("cont"))
    offsets = buckets.withColumn("offset", F.coalesce(F.sum("started").over(
        across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    sessions = (local.join(offsets.select("contributor_id", "bucket", "offset", "cont"),
                           ["contributor_id", "bucket"])
                .withColumn("session", F.col("offset") + F.col("local") - F.col("cont")))
    return (sessions.groupBy("contributor_id", "session")
            .agg(F.min("revision_ts").alias("session_start"),
                 F.max("revision_ts").alias("session_end"),
                 F.count(F.lit(1)).alias("revisions"))
            .select("contributor_id", "session_start", "session_end", "revisions"))


def compare_revisions(left: DataFrame, right: DataFrame) -> DataFrame:
    """Per page, how far two sets of flat revisions agree.

    Revisions match by page id and revision id; rows without either are passed
    over.  Counts revision ids that are ``missing`` (only on the left),
    ``extra`` (only on the right), ``differing`` and ``matching``.  An id held
    several times stands for the set of its distinct contents; null and the
    empty string are the same.  Contents travel as digests, not as texts.
    """
    content = F.sha2(F.to_json(F.array(
        *[F.coalesce(c.cast("string"), F.lit("")) for c in (
            F.unix_micros("revision_ts"), F.col("contributor_id"), F.col("username"), F.col("ip"),
            F.col("is_minor"), F.col("text"))])), 256)

    def side(revisions: DataFrame, on_left: bool) -> DataFrame:
        return (revisions.where(F.col("page_id").isNotNull() & F.col("revision_id").isNotNull())
                .select("page_id", "revision_id", content.alias("content"),
                        F.lit(on_left).alias("l"), F.lit(not on_left).alias("r")))

    contents = (side(left, True).unionByName(side(right, False))
                .groupBy("page_id", "revision_id", "content").agg(F.max("l").alias("l"), F.max("r").alias("r")))
    ids = contents.groupBy("page_id", "revision_id").agg(
        F.max("l").alias("l"), F.max("r").alias("r"), F.min(F.col("l") & F.col("r")).alias("same"))
    return ids.groupBy("page_id").agg(
        F.count_if("same").alias("matching"), F.count_if(~F.col("r")).alias("missing"),
        F.count_if(~F.col("l")).alias("extra"),
        F.count_if(F.col("l") & F.col("r") & ~F.col("same")).alias("differing"))
