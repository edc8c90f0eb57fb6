"""Quality rules: an ordered list of threshold rules learned from labelled text statistics.

Sequential covering: a rule is grown one condition at a time on two thirds of
the labelled rows, pruned on the other third, and the rows it covers are set
aside before the next rule is grown.  Every step reads counts per feature and
bin from one distributed aggregate.  The learned list is a Spark conditional
expression.  Only built-in functions are used.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.llm.tables import SPACE, read_table, stage

SYMBOLS = r"[#*$%&|<>]"
FEATURES = ("mean_word_chars", "symbol_share", "upper_share", "dup_line_share", "repeat_share", "n_words")


def text_statistics(documents: DataFrame) -> DataFrame:
    """Word, symbol and repetition counts of every whole text, with doc_id.

    Words are runs of anything but ASCII white space.  n_repeat_words counts the
    words that lie in a three-word window found at least twice in the text;
    windows are compared by 64-bit hashes.  A null text has no words, so all its
    counts are 0.  Only doc_id and text are read.
    """
    text = F.coalesce("text", F.lit(""))
    words = documents.select("doc_id", text.alias("text"), F.array_remove(F.split(text, SPACE), "").alias("words"))
    counted = words.select(
        "doc_id",
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).cast("bigint").alias("n_upper"),
        F.filter(F.split("text", "\n", -1), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]"))).alias("lines"),
        F.expr(
            "slice(transform(words, (w, i) -> xxhash64(w, get(words, i + 1), get(words, i + 2))), 1, greatest(size(words) - 2, 0))"
        ).alias("windows"),
    )
    # Windows are sorted only where some window occurs twice.
    ordered = counted.withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint")).withColumn(
        "ordered",
        F.expr(
            "CASE WHEN size(array_distinct(windows)) < size(windows) "
            "THEN sort_array(transform(windows, (h, i) -> struct(h AS h, i AS i))) END"
        ),
    )
    repeated = ordered.withColumn(
        "starts",
        F.expr(
            "sort_array(transform(filter(ordered, (s, i) -> "
            "coalesce(s.h = get(ordered, i - 1).h, false) OR coalesce(s.h = get(ordered, i + 1).h, false)), s -> s.i))"
        ),
    )
    covered = "aggregate(transform(starts, (s, i) -> least(3, coalesce(get(starts, i + 1) - s, 3))), 0, (a, x) -> a + x)"
    return repeated.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_upper", "n_dup_lines",
        F.coalesce(F.expr(covered), F.lit(0)).cast("bigint").alias("n_repeat_words"),
        F.size("lines").cast("bigint").alias("n_lines"),
    )


def with_features(statistics: DataFrame) -> DataFrame:
    """The statistics as shares, so that thresholds do not depend on text length."""

    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(0.0))

    return statistics.withColumns(
        {
            "mean_word_chars": share("word_chars", "n_words"),
            "symbol_share": share("n_symbols", "word_chars"),
            "upper_share": share("n_upper", "word_chars"),
            "dup_line_share": share("n_dup_lines", "n_lines"),
            "repeat_share": share("n_repeat_words", "n_words"),
        }
    )


@dataclass
class DecisionList:
    """Rules in order; each is a conjunction of (feature, ``>`` or ``<=``, threshold).

    The first rule that holds rejects the row; a row that none covers is kept.
    """

    rules: list[tuple[tuple[str, str, float], ...]] = field(default_factory=list)

    def rejected_by(self) -> Column:
        """Number of the first rule that holds, from 1, else null."""
        found = F.lit(None).cast("int")
        for n, rule in reversed(list(enumerate(self.rules, 1))):
            found = F.when(_holds(rule), F.lit(n)).otherwise(found)
        return found

    def __str__(self) -> str:
        return "\n".join("reject if " + " and ".join(f"{f} {op} {at:.6g}" for f, op, at in rule) for rule in self.rules)


def _holds(rule: tuple[tuple[str, str, float], ...]) -> Column:
    out = F.lit(True)
    for feature, op, at in rule:
        out = out & ((F.col(feature) > at) if op == ">" else (F.col(feature) <= at))
    return out


def _bin(value: Column, edges: list[float]) -> Column:
    """How many of the edges lie below the value."""
    return F.size(F.filter(F.array(*[F.lit(float(e)) for e in edges]), lambda e: e < value))


def learn_decision_list(
    labelled: DataFrame, features: tuple[str, ...] = FEATURES, bad: str = "bad", bins: int = 32, max_rules: int = 8,
    max_conditions: int = 3, min_precision: float = 0.95, min_covered: int = 5,
) -> DecisionList:
    """Learn rules that reject rows whose ``bad`` column is true.

    ``labelled`` holds the features, ``bad`` and ``held_out`` (rows used for
    pruning only) and is read once per condition, so pass a stored table.  A rule
    is accepted if, of the held-out rows that it covers, at least
    ``min_precision`` are bad.  Without bad rows the list is empty.
    """
    cuts = labelled.agg(*[F.percentile_approx(f, [i / bins for i in range(1, bins)], 10_000).alias(f) for f in features]).first()
    edges = {f: sorted(set(cuts[f] or [])) for f in features}
    learned = DecisionList()

    def totals(rule: tuple, held_out: bool) -> tuple[int, int]:
        rows = labelled.where((F.col("held_out") == held_out) & learned.rejected_by().isNull() & _holds(rule))
        r = rows.agg(F.count_if(bad).alias("b"), F.count("*").alias("n")).first()
        return r.b, r.n - r.b

    def conditions(rule: tuple) -> list[tuple[tuple[str, str, float], int, int]]:
        """Every next condition with the bad and good growing rows that it would leave."""
        rows = labelled.where(~F.col("held_out") & learned.rejected_by().isNull() & _holds(rule))
        binned = [F.struct(F.lit(f).alias("f"), _bin(F.col(f), edges[f]).alias("bin")) for f in features if edges[f]]
        if not binned:
            return []
        counts = rows.select(bad, F.explode(F.array(*binned)).alias("x")).groupBy("x.f", "x.bin").agg(F.count_if(bad).alias("b"), F.count("*").alias("n")).collect()
        out = []
        for f in features:
            own = {r.bin: (r.b, r.n - r.b) for r in counts if r.f == f}
            for k, at in enumerate(edges[f]):
                above = [v for b, v in own.items() if b > k]
                below = [v for b, v in own.items() if b <= k]
                out += [((f, op, float(at)), sum(v[0] for v in side), sum(v[1] for v in side)) for op, side in ((">", above), ("<=", below))]
        return out

    def precision(b: int, g: int) -> float:
        return b / (b + g) if b + g else 0.0

    while len(learned.rules) < max_rules:
        rule: tuple = ()
        b, g = totals(rule, False)
        while b >= min_covered and g and len(rule) < max_conditions:
            base = math.log2(b / (b + g))
            gain, best = max(((x[1] * (math.log2(x[1] / (x[1] + x[2])) - base), x) for x in conditions(rule) if x[1] >= min_covered), default=(0.0, None))
            if gain <= 1e-9:
                break
            rule, b, g = (*rule, best[0]), best[1], best[2]
        # Drop last conditions as long as held-out rows are told apart no worse.
        scores = [(rule[:k], *totals(rule[:k], True)) for k in range(1, len(rule) + 1)]
        kept, hb, hg = max(scores, key=lambda s: (precision(s[1], s[2]) >= min_precision, s[1] - s[2]), default=((), 0, 0))
        if not kept or hb == 0 or precision(hb, hg) < min_precision:
            break
        learned.rules.append(kept)
    return learned


def judged_statistics(documents: DataFrame, labels: DataFrame, job: str = "quality-rules") -> DataFrame:
    """Statistics of every document with ``base_failed``, ``rejected_by`` and ``kept``.

    ``labels`` (doc_id, quality) teaches the list; rows with quality 0 are bad,
    null qualities are left out.  The base rule rejects texts of under 50 words
    and texts of which over half the words lie in repeated three-word windows.
    """
    statistics = stage(with_features(text_statistics(documents)), job)
    known = labels.where("quality IS NOT NULL").select(F.col("doc_id").alias("labelled_id"), (F.col("quality") == 0).alias("bad"))
    labelled = statistics.join(known, F.col("doc_id") == F.col("labelled_id")).select(
        *FEATURES, "bad", (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("held_out")
    )
    rules = learn_decision_list(stage(labelled, f"{job}-labelled"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return statistics.withColumn("base_failed", failed).withColumn("rejected_by", rules.rejected_by()).withColumn(
        "kept", ~F.col("base_failed") & F.col("rejected_by").isNull()
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    judged = judged_statistics(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rejected_by"
    )
