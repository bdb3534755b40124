"""Licence notices in texts, by a trained paragraph classifier.

A paragraph is a line, or a run of short lines, as a notice is often wrapped.  It is
split into lower-case words of letters and digits.  A multinomial logistic
regression on single words and word pairs tells licence families, notices of
other licences ("unknown") and ordinary text apart.  It is trained on templates of
each, with words left out, and on a bounded sample of the corpus's own paragraphs.

Only features with a word that is rare in ordinary text carry weight.  So
paragraphs without such a word are ordinary for the model, and need no scoring.
The weights of the others' features are joined and added up.  A prediction
stands if its probability reaches the level that nearly all held-out variants of
the templates reach, and if it shares most word pairs with one template of that
family.  A paragraph that looks like a licence but fails either test is "unknown".

A null text has no paragraphs, and an empty table gives an empty result.  Rows that
repeat an id are scanned one by one.
"""

from __future__ import annotations

import json
from collections import Counter
from dataclasses import dataclass
from pathlib import Path

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rakbuku.llm.common import read
from rakbuku.sources.workspace import ensure_checkpoint_dir

#: Paragraphs of the corpus that training takes as ordinary text, at most, and words of each that it looks at.
ORDINARY, ORDINARY_WORDS = 2000, 60
#: Share of held-out variants that must reach the level, and of the word pairs to share with a template.
CALIBRATED, CONFIRMED = 0.98, 0.6
#: A word is rare if at most this share of ordinary paragraphs has it.
RARE = 0.01
#: Lines up to this many characters join the next one, and what stands for their line end.
SHORT, JOINED = 100, "\ue000"


@dataclass(frozen=True)
class LicenceModel:
    """Weights (family, feature, weight), offsets by family, the level to reach, and the templates' word pairs."""

    weights: list[tuple[str, str, float]]
    offsets: dict[str, float]
    level: float
    pairs: list[tuple[str, int, str]]
    telling: list[str]


def load_templates(path: str | None = None) -> dict[str, list[str]]:
    """Template paragraphs by licence family, of other licences ("unknown") and of ordinary text ("none")."""
    return json.loads((Path(path) if path else Path(__file__).with_name("licence_texts.json")).read_text())


def _words(c: Column) -> Column:
    return F.filter(F.split(F.lower(c), "[^a-z0-9]+"), lambda w: w != "")


def _paragraphs(text: Column) -> Column:
    """Lines of a text, runs of short ones as one."""
    wrapped = rf"(?md)^(.{{1,{SHORT}}})\n(?=.{{1,{SHORT}}}$)"
    return F.split(F.regexp_replace(text, wrapped, f"$1{JOINED}"), "\n")


def _with_features(rows: DataFrame) -> DataFrame:
    """Adds _pairs and _features (pairs and single words, each once) to rows with _words."""
    return (rows.withColumn("_pairs", F.expr("""array_distinct(if(size(_words) < 2, array(),
                transform(sequence(0, size(_words) - 2), i -> concat(get(_words, i), ' ', get(_words, i + 1)))))"""))
            .withColumn("_features", F.concat("_pairs", F.array_distinct("_words"))))


def train(docs: DataFrame, templates: dict[str, list[str]], text_col: str = "text") -> LicenceModel:
    """Fit the classifier; of the corpus it sees at most ``ORDINARY`` paragraphs that resemble no template."""
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    rows = [(family, i, text) for family, texts in templates.items() for i, text in enumerate(texts)]
    given = _with_features(spark.createDataFrame(rows, "family string, nth int, _p string")
                           .withColumn("_words", _words(F.col("_p"))))
    found = given.where("family != 'none'").select("family", "nth", "_words", "_pairs").collect()
    known = F.array(*[F.lit(p) for p in sorted({p for r in found for p in r["_pairs"]})])
    # Variants: whole, and without every fifth word, from each of the first five on.
    variants = (given.select("family", F.explode(F.sequence(F.lit(-1), F.lit(4))).alias("gap"), F.col("_words").alias("w"))
                .withColumn("_words", F.expr("filter(w, (x, i) -> gap < 0 or size(w) < 6 or i % 5 != gap)")).drop("w"))
    some = docs.select(F.explode(_paragraphs(F.col(text_col))).alias("_p")).limit(2 * ORDINARY)
    some = _with_features(some.select(F.slice(_words(F.col("_p")), 1, ORDINARY_WORDS).alias("_words")))
    ordinary = (some.where((F.size("_words") > 0) & (2 * F.size(F.array_intersect("_pairs", known)) <= F.size("_pairs")))
                .limit(ORDINARY).select(F.lit("none").alias("family"), F.lit(-1).alias("gap"), "_words").checkpoint())
    held = {r["w"]: r["n"] for r in ordinary.select(F.explode(F.array_distinct("_words")).alias("w")).where(
        F.col("w").isin({w for r in found for w in r["_words"]})).groupBy("w").agg(F.count(F.lit(1)).alias("n")).collect()}
    most = RARE * ordinary.count()
    telling = sorted({w for r in found for w in r["_words"] if held.get(w, 0) <= most})
    names = ["none", *sorted(set(templates) - {"none"})]
    number = F.expr("CASE family " + " ".join(f"WHEN '{n}' THEN {i}D" for i, n in enumerate(names)) + " END")
    rare = F.array(*[F.lit(w) for w in telling])
    learned = (_with_features(variants.unionByName(ordinary))
               .withColumn("_features", F.filter("_features", lambda f: F.arrays_overlap(F.split(f, " "), rare)))
               .where(F.size("_features") > 0)  # the others are ordinary without asking
               .withColumn("label", number)
               .withColumn("weight", F.when(F.col("family") == "none", 0.2).otherwise(1.0)).checkpoint())
    vocabulary = CountVectorizer(inputCol="_features", outputCol="vector", binary=True, vocabSize=1 << 13).fit(
        learned.where("gap >= 0 or family != 'none'"))
    fitted = LogisticRegression(featuresCol="vector", weightCol="weight", family="multinomial", regParam=1e-3,
                                maxIter=40).fit(vocabulary.transform(learned.where("gap != 4")))
    matrix = fitted.coefficientMatrix.toArray()
    weights = [(n, word, float(matrix[i, j])) for i, n in enumerate(names) for j, word in enumerate(vocabulary.vocabulary)]
    model = LicenceModel(weights, dict(zip(names, map(float, fitted.interceptVector.toArray()))), 0.0,
                         [(r["family"], r["nth"], p) for r in found for p in r["_pairs"]], telling)
    tried = _probabilities(learned.where("gap = 4 and family not in ('none', 'unknown')").withColumn("_key", F.monotonically_increasing_id()).checkpoint(), model)
    right = tried.where("family = guess").agg(F.percentile("probability", 1 - CALIBRATED)).first()[0]
    return LicenceModel(model.weights, model.offsets, min(right or 0.5, 0.9), model.pairs, telling)


def _probabilities(rows: DataFrame, model: LicenceModel) -> DataFrame:
    """``rows`` (with a unique _key) and the likeliest family but "none", its probability, and that of "none"."""
    spark = rows.sparkSession
    by_word: dict[str, dict[str, float]] = {}
    for family, word, weight in model.weights:
        by_word.setdefault(word, {})[family] = weight
    names = list(model.offsets)
    table = spark.createDataFrame([(w, [v[n] for n in names]) for w, v in by_word.items()], "_f string, _w array<double>")
    sums = (rows.select("_key", F.explode("_features").alias("_f")).join(F.broadcast(table), "_f")
            .groupBy("_key").agg(*[F.sum(F.col("_w")[i]).alias(f"_s{i}") for i in range(len(names))]))
    powers = [F.exp(F.coalesce(F.col(f"_s{i}"), F.lit(0.0)) + model.offsets[n]) for i, n in enumerate(names)]
    best = F.array_max(F.array(*[F.struct(F.col(f"_e{i}").alias("p"), F.lit(n).alias("n"))
                                 for i, n in enumerate(names) if n != "none"]))
    total = sum((F.col(f"_e{i}") for i in range(1, len(names))), F.col("_e0"))
    return (rows.join(sums, "_key", "left").withColumns({f"_e{i}": p for i, p in enumerate(powers)})
            .withColumn("_best", best).withColumn("_all", total)
            .withColumn("guess", F.col("_best.n")).withColumn("probability", F.col("_best.p") / F.col("_all"))
            .withColumn("ordinary", F.col("_e0") / F.col("_all"))
            .drop("_best", "_all", *[f"_s{i}" for i in range(len(names))], *[f"_e{i}" for i in range(len(names))]))


def scan(docs: DataFrame, model: LicenceModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per licence notice: id, paragraph (its number from 0), family, probability, overlap, notice."""
    ensure_checkpoint_dir(docs.sparkSession)
    lines = (docs.select(F.col(id_col), F.posexplode(_paragraphs(F.col(text_col))).alias("paragraph", "notice"))
             .withColumn("_words", _words(F.col("notice")))
             .where(F.arrays_overlap("_words", F.lit(model.telling))))
    rows = _with_features(lines).withColumn("_key", F.monotonically_increasing_id()).checkpoint()
    scored = _probabilities(rows, model).where("ordinary < 0.5")
    sizes = Counter((family, nth) for family, nth, _ in model.pairs)
    pairs = docs.sparkSession.createDataFrame([(family, nth, pair, sizes[family, nth]) for family, nth, pair in model.pairs],
                                              "guess string, _nth int, _pair string, _size int")
    overlap = (scored.select("_key", "guess", F.size("_pairs").alias("_n"), F.explode("_pairs").alias("_pair"))
               .join(F.broadcast(pairs), ["guess", "_pair"]).groupBy("_key", "_nth", "_n", "_size").count()
               .groupBy("_key").agg(F.max(F.col("count") / F.least("_n", "_size")).alias("overlap")))
    sure = (F.col("probability") >= model.level) & (F.col("overlap") >= CONFIRMED)
    return (scored.join(overlap, "_key", "left").withColumn("overlap", F.coalesce("overlap", F.lit(0.0)))
            .select(id_col, "paragraph", F.when(sure, F.col("guess")).otherwise("unknown").alias("family"),
                    "probability", "overlap", F.translate("notice", JOINED, "\n").alias("notice")))


def documents_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents of a folder."""
    docs = read(spark, data_dir, "documents")
    return scan(docs, train(docs, load_templates()))
