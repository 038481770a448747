"""Secrets in texts: known formats, and random strings by Markov models.

Three patterns find credentials that name themselves.  Two character Markov
models, one of random strings and one of ordinary identifiers, judge the other
long strings: those far likelier under the first are secrets too.  Everything
here is built-in Spark functions; no text leaves the JVM.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.common import column, stored, text_or_empty

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Runs of one character class: asking for the least length in the pattern
# finds the same matches as dropping shorter ones afterwards.
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
#: Strings that the models judge, and those that may teach them ordinary spelling.
STRING = r"[A-Za-z0-9+/_=-]{20,}"
WORD = r"[A-Za-z0-9+/_=-]{8,}"
#: Where small letters, capitals and digits change; a capital may begin a word.
CHANGE = r"[a-z](?=[A-Z0-9])|[A-Z](?=[0-9])|[0-9](?=[A-Za-z])"

#: Characters that the models know.
ALPHABET = string.ascii_letters + string.digits + "+/_=.-"
#: How far each model goes by how common a character is at all, rather than by
#: what it follows; and how far that goes by chance alone.  Shares, unlike sample
#: counts, weigh the same in a corpus of any size.
RANDOM_SHARE, ORDINARY_SHARE, CHANCE_SHARE = 0.5, 0.02, 0.05



def _matches(text: Column, pattern: str, kind: str) -> Column:
    """Non-overlapping matches from the left, each with the length of the gap before it."""
    found = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    matches = F.transform(found, lambda x, place: F.struct(
        F.lit(KINDS.index(kind)).alias("rank"), place.alias("place"), F.length(x["gap"]).alias("gap"), x["match"].alias("value")))
    # Behind the last match lies one more gap.
    return F.when(text.rlike(pattern), F.filter(matches, lambda m: m["value"].isNotNull())).otherwise(F.array())


def _secret_value(assignment: Column) -> Column:
    return F.regexp_extract(assignment, ASSIGN, 2)


def _spans(scanned: DataFrame) -> DataFrame:
    """``row, rank, start, end, value`` of all matches that count, in code points.

    Short named values are left out, and so are strings that another span touches.
    """
    matches = scanned.select("row", F.explode("matches").alias("m")).select("row", "m.*").repartition("row")
    so_far = lambda window: window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("gap") + F.length("value")).over(so_far(Window.partitionBy("row", "rank").orderBy("place"))).cast("int")
    spans = (matches.select("row", "rank", "value", end.alias("end")).withColumn("start", F.col("end") - F.length("value"))
             .where((F.col("rank") != 0) | (F.length(_secret_value(F.col("value"))) >= 12)))
    # Of the spans that start before a string ends, does any end after it starts?
    string = F.col("rank") == KINDS.index("random")
    by_place = Window.partitionBy("row").orderBy(F.when(string, F.col("end")).otherwise(F.col("start")), F.desc("rank"))
    reach = F.max(F.when(~string, F.col("end"))).over(so_far(by_place))
    return (spans.withColumn("touched", string & F.coalesce(reach > F.col("start"), F.lit(False)))
            .where("NOT touched").select("row", "rank", "start", "end", "value"))


def _steps(strings: DataFrame, *keep: str) -> DataFrame:
    """One row for each pair of neighbouring characters of ``value``."""
    letters, size = F.split("value", "", -1), F.length("value")
    pairs = F.arrays_zip(F.slice(letters, F.lit(1), size - 1).alias("here"), F.slice(letters, F.lit(2), size).alias("next"))
    return strings.where(size > 1).select(*keep, F.explode(pairs).alias("step")).select(*keep, "step.here", "step.next")


def markov_ratios(samples: DataFrame) -> DataFrame:
    """Log-likelihood ratio of each character step: (here, next, ratio).

    ``samples`` holds ``value`` and whether it is ``random``.  Each model mixes
    what follows a character with how common the next one is at all, so steps
    that no sample has are judged too.  The table is the square of the alphabet.
    """
    counts = _steps(samples, "random").groupBy("here", "next").agg(
        F.count_if("random").alias("r"), F.count_if(~F.col("random")).alias("o"))
    letters = F.array(*map(F.lit, ALPHABET))
    steps = (samples.sparkSession.range(1).select(F.explode(letters).alias("here"))
             .select("here", F.explode(letters).alias("next")).join(counts, ["here", "next"], "left").fillna(0, ["r", "o"]))

    def chance(n: str, share: float) -> Column:
        total = lambda *by: F.sum(n).over(Window.partitionBy(*by))
        part = lambda x, whole, otherwise: F.when(whole > 0, x / whole).otherwise(otherwise)
        equal = F.lit(1 / len(ALPHABET))
        common = (1 - CHANCE_SHARE) * part(total("next"), total(F.lit(0)), equal) + CHANCE_SHARE * equal
        return (1 - share) * part(F.col(n), total("here"), common) + share * common

    ratio = F.ln(chance("r", RANDOM_SHARE)) - F.ln(chance("o", ORDINARY_SHARE))
    return steps.select("here", "next", ratio.alias("ratio"))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_ratio: float = 12.0) -> DataFrame:
    """Spans of secrets in every whole text of ``docs``.

    Returns the id column and ``spans``, sorted: start and end (code points, end
    exclusive), ``kind`` and ``value``.  Kinds are ``assign`` (a named value of 12
    or more characters), ``access`` (key ids of a known form), ``hex`` (16 or more
    digits) and ``random``: other strings of 20 or more characters whose
    log-likelihood ratio is at least ``least_ratio`` and that no other span touches.

    Both models learn from the whole corpus: random strings from the values that
    the three patterns find, ordinary ones from all other strings of 8 or more
    characters, separator lines and times included.  Strings that change between
    small letters, capitals and digits at more than every fifth character may be
    secrets themselves and teach nothing.  Without any secrets to learn from,
    nothing is called random.  Null texts count as empty; each input
    row gives one row, repeated ids included.
    """
    text = F.col("text")
    patterns = zip(KINDS, (ASSIGN, ACCESS, HEX, STRING))
    scanned = stored(
        docs.select(column(id_col).alias("id"), text_or_empty(text_col).alias("text"))
        .select(F.monotonically_increasing_id().alias("row"), "id", F.concat(*[_matches(text, p, kind) for kind, p in patterns]).alias("matches")), "scanned")
    spans = stored(_spans(scanned), "spans")
    named = F.col("rank") < KINDS.index("random")

    secrets = spans.where(named).select(
        F.when(F.col("rank") == 0, _secret_value(F.col("value"))).otherwise(F.col("value")).alias("value"), F.lit(True).alias("random"))
    unnamed = F.when(text.rlike(ASSIGN), F.regexp_replace(text, ASSIGN, " ")).otherwise(text)
    words = (docs.select(text_or_empty(text_col).alias("text"))
             .select(F.explode(F.regexp_extract_all(unnamed, F.lit(WORD), F.lit(0))).alias("value"))
             .where(~F.col("value").rlike(f"{HEX}|{ACCESS}") & (F.regexp_count("value", F.lit(CHANGE)) * 5 <= F.length("value")))
             .withColumn("random", F.lit(False)))
    ratios = stored(markov_ratios(secrets.unionByName(words)), "markov-ratios")

    if secrets.isEmpty():
        found = spans.where(named)
    else:
        # At most a few thousand rows: the square of the alphabet.
        likely = (_steps(spans.where(~named), "row", "start").join(F.broadcast(ratios), ["here", "next"])
                  .groupBy("row", "start").agg(F.sum("ratio").alias("ratio")))
        # No named span starts where an untouched string does.
        found = spans.join(likely, ["row", "start"], "left").where(named | (F.col("ratio") >= least_ratio))
    kind = F.element_at(F.array(*map(F.lit, KINDS)), F.col("rank") + 1)
    listed = found.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "rank", "end", kind.alias("kind"), "value"))).alias("spans"))
    every = F.transform(F.coalesce("spans", F.array()), lambda s: F.struct(*[s[name].alias(name) for name in ("start", "end", "kind", "value")]))
    return scanned.select("row", "id").join(listed, "row", "left").select(F.col("id").alias(id_col), every.alias("spans"))
