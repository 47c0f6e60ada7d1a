"""Document quality by a learned decision list.

``measure`` gives each document a few counts and ratios.  ``learn_rules``
builds an ordered list of threshold conjunctions from labelled documents by
sequential covering: a rule grows by the condition with the best information
gain, is pruned on rows held aside, and the documents it covers leave the
training rows.  A rule is an ordinary Spark condition, so judging a corpus is
one pass of built-in functions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.text import WHITE_SPACE, let, words_in_repeats, words_of
from shelfwise.session import checkpoint_root

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FEATURES = ("word_length", "symbols_per_word", "marks_per_word", "capitals_per_char", "dup_line_share",
            "repeat_share", "distinct_share", "words_per_line")


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > self.threshold if self.above else value <= self.threshold


@dataclass(frozen=True)
class Rule:
    """Reject a document when all conditions hold."""

    conditions: tuple[Condition, ...]

    def column(self) -> Column:
        out = F.lit(True)
        for c in self.conditions:
            out = out & c.column()
        return out


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``COUNTS`` and ``FEATURES`` of the whole text.

    A null or empty text has no words: its counts and features are 0.  Columns
    of ``docs`` that carry one of these names are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(f"[^{WHITE_SPACE}]"))
    counted = let(words_of(F.col(text)), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        words_in_repeats(w, 8).cast("long").alias("n_repeat_words"),
        F.size(F.array_distinct(w)).alias("n_distinct"),
    ))
    lined = let(lines, lambda x: F.struct(
        F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    kept = [c for c in docs.columns if c not in {*COUNTS, *FEATURES}]
    words, lines_, marks, capitals = ("_" * (1 + max(map(len, kept), default=0)) + c for c in "wlmc")  # longer than any column's name
    out = docs.select(
        *[F.col(f"`{c}`") for c in kept], counted.alias(words), lined.alias(lines_),
        F.regexp_count(body, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(body, F.lit("[!-/:-@\\[-`{-~]")).alias(marks),
        F.regexp_count(body, F.lit("\\p{Lu}")).alias(capitals),
    )
    share = lambda a, b: F.coalesce(a / F.nullif(b.cast("double"), F.lit(0.0)), F.lit(0.0))
    n = F.col(words)["n_words"]
    return out.select(
        *[F.col(f"`{c}`") for c in kept], n.alias("n_words"), F.col(words)["word_chars"].alias("word_chars"), "n_symbols",
        F.col(lines_)["n_dup_lines"].alias("n_dup_lines"), F.col(words)["n_repeat_words"].alias("n_repeat_words"),
        share(F.col(words)["word_chars"], n).alias("word_length"),
        share(F.col("n_symbols"), n).alias("symbols_per_word"),
        share(F.col(marks), n).alias("marks_per_word"),
        share(F.col(capitals), F.col(words)["word_chars"]).alias("capitals_per_char"),
        share(F.col(lines_)["n_dup_lines"], F.col(lines_)["n_lines"]).alias("dup_line_share"),
        share(F.col(words)["n_repeat_words"], n).alias("repeat_share"),
        share(F.col(words)["n_distinct"], n).alias("distinct_share"),
        share(n, F.col(lines_)["n_lines"]).alias("words_per_line"),
    )


def base_failed() -> Column:
    """Fewer than 20 words, or over 30 % of them in repeated runs of eight."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def labelled_sample(docs: DataFrame, labels: DataFrame, most_labelled: int = 20_000) -> DataFrame:
    """Measured documents with a 0/1 ``quality`` label: those ``most_labelled`` whose ids hash lowest.

    The bound keeps training small however large the corpus is.  Labels
    without a document, with a null or with another value are left out.
    """
    chosen = (labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "quality").limit(most_labelled).dropDuplicates(["doc_id"]))
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return measure(found).select("doc_id", "quality", *COUNTS, *FEATURES)


def learn_rules(sample: DataFrame, least_precision: float = 0.9, least_covered: int = 5, most_rules: int = 12,
                most_conditions: int = 4, n_cuts: int = 60) -> list[Rule]:
    """An ordered list of rules that find low-quality documents.

    ``sample`` has ``quality`` and ``FEATURES``.  Two thirds of its rows grow
    rules and one third prunes and accepts them: a rule stays if at least
    ``least_precision`` of the rows it covers there are of low quality.  Without
    rows of both labels the list is empty.  Each step is one small aggregate.
    """
    checkpoint_root(sample.sparkSession)
    # The filter comes after the checkpoint: the optimizer would move it, and all measuring, before the choice of the sample.
    rows = sample.select(
        base_failed().alias("failed"), (F.pmod(F.xxhash64("doc_id", F.lit("held")), F.lit(3)) == 0).alias("held"),
        (F.col("quality") == 0).cast("int").alias("bad"), *FEATURES).checkpoint().where("not failed").drop("failed")
    steps = [k / n_cuts for k in range(n_cuts + 1)]
    cuts = rows.agg(*[F.percentile(f, F.array(*map(F.lit, steps))).alias(f) for f in FEATURES]).head()
    seen = {f: sorted(set(cuts[f] or [])) for f in FEATURES}
    # Halfway between values that occur, so that a rule keeps its distance from the documents it spares.
    cuts = {f: [(a + b) / 2 for a, b in zip(seen[f], seen[f][1:])] for f in FEATURES}
    binned = F.array(*[F.struct(
        F.lit(f).alias("feature"),
        sum((F.when(F.col(f) > c, 1).otherwise(0) for c in cuts[f]), F.lit(0)).alias("bin")) for f in FEATURES])
    rows = rows.withColumn("bins", binned).checkpoint()
    rules: list[Rule] = []
    left = rows
    while len(rules) < most_rules:
        rule = _prune(left, _grow(left, cuts, most_conditions))
        if rule is None:
            break
        bad, good = _covered(left.where("held"), [rule])[0]
        if bad < least_covered or bad < least_precision * (bad + good):
            break
        rules.append(rule)
        left = left.where(~rule.column())
    return rules


def _grow(left: DataFrame, cuts: dict[str, list[float]], most_conditions: int) -> list[Condition]:
    chosen: list[Condition] = []
    while len(chosen) < most_conditions:
        at = left.where(~F.col("held") & Rule(tuple(chosen)).column())
        counts: dict[str, dict[int, tuple[int, int]]] = {f: {} for f in FEATURES}
        for r in (at.select("bad", F.explode("bins").alias("b")).groupBy("b.feature", "b.bin")
                  .agg(F.sum("bad").alias("bad"), F.count("*").alias("n")).collect()):
            counts[r["feature"]][r["bin"]] = (r["bad"], r["n"] - r["bad"])
        bad, good = (sum(x[i] for x in counts[FEATURES[0]].values()) for i in (0, 1))
        if not bad or not good:
            break
        now, best = math.log2(bad / (bad + good)), (0.0, None)
        for f in FEATURES:
            below = [0, 0]
            for k, cut in enumerate(cuts[f]):
                for i in (0, 1):
                    below[i] += counts[f].get(k, (0, 0))[i]
                for above, (p, n) in ((False, below), (True, (bad - below[0], good - below[1]))):
                    gain = p * (math.log2(p / (p + n)) - now) if p else 0.0
                    if gain > best[0] + 1e-9:
                        best = gain, Condition(f, above, cut)
        if best[1] is None:
            break
        chosen.append(best[1])
    return chosen


def _covered(rows: DataFrame, rules: list[Rule]) -> list[tuple[int, int]]:
    """Low-quality and other rows that each rule covers."""
    got = rows.agg(*[F.coalesce(F.sum(F.when(r.column() & (F.col("bad") == v), 1)), F.lit(0)) for r in rules for v in (1, 0)]).head()
    return [(got[2 * i], got[2 * i + 1]) for i in range(len(rules))]


def _prune(left: DataFrame, grown: list[Condition]) -> Rule | None:
    """The beginning of ``grown`` that does best on the rows held aside; the shorter one on a tie."""
    if not grown:
        return None
    rules = [Rule(tuple(grown[: k + 1])) for k in range(len(grown))]
    scored = [((bad - good) / max(1, bad + good), -k) for k, (bad, good) in enumerate(_covered(left.where("held"), rules))]
    return rules[-max(scored)[1]]


def rejecting_rule(rules: list[Rule]) -> Column:
    """The 1-based number of the first rule that rejects a measured document, else null."""
    out = F.lit(None).cast("int")
    for k in range(len(rules), 0, -1):
        out = F.when(rules[k - 1].column(), F.lit(k)).otherwise(out)
    return out


def kept_documents(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """``docs`` that neither a base condition nor a rule rejects, with their own columns."""
    own = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc"), F.col("text").alias("_text"))
    kept = measure(own, "_text").where(~base_failed() & rejecting_rule(rules).isNull())
    return kept.select(*[F.col("_doc").getField(c).alias(c) for c in docs.columns])


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` measured, with ``base_failed``, the ``rule`` that rejects each (or null) and ``kept``.

    An empty table, or one without labels, is judged by the base conditions alone.
    """
    rules = learn_rules(labelled_sample(docs, labels))
    return (measure(docs).withColumn("base_failed", base_failed()).withColumn("rule", rejecting_rule(rules))
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))
