"""Quality rules learned from labels, as an ordered list of readable conditions.

Every text gets a few statistics from built-in functions.  Sequential
covering then learns from labelled texts: a rule grows one threshold at a
time towards texts labelled bad, is pruned on texts that it hasn't seen, and
takes the texts it covers out of the next rule's sight.  The result is one
Spark conditional expression, such as

    CASE WHEN symbol_share > 0.11 AND word_length <= 7.2 THEN false ... ELSE true END

A null text counts as empty.  Shares of an empty text are 0.  A label other
than 0 and 1 is ignored; without bad examples the list is empty and keeps all.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rakbuku.llm.common import WORD, read
from rakbuku.sources.workspace import ensure_checkpoint_dir

#: Words of a window, thresholds tried of each statistic, and limits of the list and of a rule.
WINDOW, THRESHOLDS, MAX_RULES, MAX_CONDITIONS = 5, 24, 8, 3
#: Share of bad texts among those that a rule covers, on texts that it hasn't seen, and fewest texts covered.
PRECISION, SUPPORT = 0.9, 3
#: What the rules may look at.
SHARES = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "exclamation_share": "n_exclamations / greatest(word_chars, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "duplicate_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
}


def text_statistics(docs: DataFrame, text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` without the text, with the counts that rules are made of.

    n_repeat_words counts the words inside windows that stand in the text twice or more.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rest = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    hashed = ", ".join(f"get(_words, i + {k})" for k in range(window))
    # Each step uses the column before it more than once, so Spark computes that column once, not once an element.
    return (docs.select(*rest, text.alias("_text"), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("_words"))
            .withColumn("_lines", F.expr(r"filter(split(_text, '\n'), line -> line rlike '[^\\x20\\x09-\\x0D]')"))
            .withColumn("n_words", F.size("_words").cast("long"))
            .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
            .withColumn("n_symbols", F.regexp_count("_text", F.lit("[#*$%&|<>]")).cast("long"))
            .withColumn("n_capitals", F.regexp_count("_text", F.lit(r"\p{Lu}")).cast("long"))
            .withColumn("n_exclamations", F.regexp_count("_text", F.lit("!")).cast("long"))
            .withColumn("n_lines", F.size("_lines").cast("long"))
            .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
            .withColumn("_windows", F.expr(f"""if(size(_words) < {window}, array(),
                transform(sequence(0, size(_words) - {window}), i -> xxhash64({hashed})))"""))
            .withColumn("_sorted", F.expr("""if(size(array_distinct(_windows)) = size(_windows), array(),
                array_sort(transform(_windows, (w, i) -> struct(w, i))))"""))
            .withColumn("_twice", F.expr("""array_sort(transform(filter(_sorted, (s, k) ->
                s.w <=> get(_sorted, k - 1).w or s.w <=> get(_sorted, k + 1).w), s -> s.i))"""))
            .withColumn("n_repeat_words", F.expr(f"""aggregate(transform(_twice, (p, k) ->
                least({window}, coalesce(get(_twice, k + 1) - p, {window}))), 0L, (a, b) -> a + b)"""))
            .drop("_text", "_words", "_lines", "_windows", "_sorted", "_twice"))


def fails_base(window: int = WINDOW) -> Column:
    """Too short, or more than a fifth of it repeated."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    name: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.name} {'>' if self.above else '<='} {self.threshold!r}D"


@dataclass(frozen=True)
class DecisionList:
    """Rules in order; a text that meets all conditions of one is bad."""

    rules: list[list[Condition]]

    def keeps(self) -> Column:
        cases = " ".join(f"WHEN {' AND '.join(map(str, rule))} THEN false" for rule in self.rules)
        return F.expr(f"CASE {cases} ELSE true END") if cases else F.lit(True)


def _gain(bad: int, good: int, all_bad: int, all_good: int) -> float:
    """How much purer the covered texts are, weighted by the bad ones among them."""
    return bad * ((bad + 1) / (bad + good + 2) - (all_bad + 1) / (all_bad + all_good + 2))


def learn(rows: DataFrame, names: list[str], label: str, max_rules: int = MAX_RULES,
          max_conditions: int = MAX_CONDITIONS) -> DecisionList:
    """Learn from numeric columns ``names`` and ``label`` (0 bad, 1 good); only counts reach the driver."""
    ensure_checkpoint_dir(rows.sparkSession)
    left = (rows.where(F.col(label).isin(0, 1))
            .select(*names, (F.col(label) == 0).alias("_bad"), (F.rand(5) < 0.3).alias("_prune")).checkpoint())
    cuts = left.where("_bad").agg(*[F.percentile_approx(n, [i / THRESHOLDS for i in range(THRESHOLDS + 1)], 1000)
                                    for n in names]).first()
    also = left.where("not _bad").agg(*[F.percentile_approx(n, [i / THRESHOLDS for i in range(THRESHOLDS + 1)], 1000)
                                        for n in names]).first()
    values = {n: sorted({float(x) for x in [*(a or []), *(b or [])]}) for n, a, b in zip(names, cuts, also)}
    # Half way between two values that occur, so that a text just off a good one isn't cut.
    steps = {n: [(a + b) / 2 for a, b in zip(v, v[1:])] for n, v in values.items()}
    rules: list[list[Condition]] = []
    while len(rules) < max_rules:
        rule: list[Condition] = []
        while len(rule) < max_conditions:
            inside = reduce(lambda df, c: df.where(str(c)), rule, left.where("not _prune"))
            places = F.expr("array(%s)" % ", ".join(
                f"struct('{n}' AS name, size(filter(array({', '.join(f'{t!r}D' for t in steps[n])}), t -> t < {n})) AS above)"
                for n in names))
            counts = (inside.select("_bad", F.inline(places)).groupBy("name", "above")
                      .agg(F.count_if("_bad").alias("bad"), F.count_if(~F.col("_bad")).alias("good")).collect())
            all_bad, all_good = (sum(r[k] for r in counts if r["name"] == names[0]) for k in ("bad", "good"))
            if not all_bad or (rule and not all_good):
                break
            tried = []
            for n in names:
                for i, threshold in enumerate(steps[n]):
                    over = [r for r in counts if r["name"] == n and r["above"] > i]
                    bad, good = (sum(r[k] for r in over) for k in ("bad", "good"))
                    tried.append((_gain(bad, good, all_bad, all_good), n, True, threshold))
                    tried.append((_gain(all_bad - bad, all_good - good, all_bad, all_good), n, False, threshold))
            gain, *best = max(tried)
            if gain <= 0:
                break
            rule.append(Condition(*best))
        if not rule:
            break
        starts = [" AND ".join(map(str, rule[: i + 1])) for i in range(len(rule))]
        unseen = left.where("_prune").agg(*[F.count_if(F.expr(f"({s}) AND {b}")) for s in starts
                                            for b in ("_bad", "NOT _bad")]).first()
        worth = [(bad - good) / (bad + good) if bad + good else -1.0 for bad, good in zip(unseen[::2], unseen[1::2])]
        keep = worth.index(max(worth))
        bad, good = unseen[2 * keep], unseen[2 * keep + 1]
        if bad + good < SUPPORT or bad < PRECISION * (bad + good):
            break
        rules.append(rule[: keep + 1])
        left = left.where(f"NOT ({starts[keep]})")
    return DecisionList(rules)


def judge(stats: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality") -> DataFrame:
    """``stats`` with base_failed and kept, by rules learned from ``labels``."""
    shares = stats.select("*", *[F.expr(f"CAST({e} AS double)").alias(n) for n, e in SHARES.items()])
    known = (shares.where(~fails_base())
             .join(labels.select(F.col(id_col).alias("_id"), F.col(label_col).alias("_label")),
                   F.col(id_col) == F.col("_id")))
    rules = learn(known, list(SHARES), "_label")
    return (shares.withColumn("base_failed", fails_base())
            .withColumn("kept", ~F.col("base_failed") & rules.keeps()).drop(*SHARES))


def documents_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document and whether the learned rules keep it."""
    ensure_checkpoint_dir(spark)
    stats = text_statistics(read(spark, data_dir, "documents").select("doc_id", "text")).checkpoint()
    return judge(stats, read(spark, data_dir, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
