"""Find credentials in texts: patterns propose findings, a random forest drops the false ones.

Everything runs as DataFrame expressions and Spark ML. Candidates are long runs
of key-like characters with a digit, whatever is assigned to a credential's name,
and passwords in addresses. The forest judges each by its length, its
changes between letters, digits and cases, how much of it consists of common
words, whether it looks like a path or an address, and the words before it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.session import stored

#: Words that announce a credential, and what stands between such a name and its value.
NAMES = r"(?i:password|passwd|pwd|secret|token|api.?key|access.?key|private.?key|credential|auth|bearer)"
ASSIGNED = r"[\"']?\s{0,3}[=:]{1,2}>?\s{0,3}[\"']?"
#: Runs of 16 key characters or more, at least one of them a digit.
KEY = r"(?<![\w+/@.\-])(?=[A-Za-z+/_@.\-]*[0-9])[A-Za-z0-9+/_@.\-]{16,}"
#: Whatever is assigned to a credential's name: up to the closing quote, or else up to a space.
#: The short looks back come first, because the one for a name is slow.
VALUE = rf"(?<=[=:>\s\"'])(?<=[=:]>?\s{{0,3}}[\"']?)(?<={NAMES}{ASSIGNED})(?![\"'\s=:>])(?:(?<=\")[^\"\n]+(?=\")|(?<=')[^'\n]+(?=')|\S*[^\s\"'.,;:)\]}}>])"
#: The password in an address such as scheme://user:password@host.
ADDRESS_PASSWORD = r"(?<=:)(?<=://[^\s/:@]{0,64}:)[^\s/]+(?=@)"
CANDIDATE = f"{VALUE}|{ADDRESS_PASSWORD}|{KEY}"
#: Characters before a candidate that count as its neighbourhood.
CONTEXT = 32
#: Findings whose places are added up together.
GROUP = 256
#: A neighbourhood that ends where the value of a credential begins.
NAMED = rf"{NAMES}{ASSIGNED}$|://[^\s/:@]*:$"
#: Credentials that are masked wherever they stand in their text; shorter ones and plain words only where they are found.
UNMISTAKABLE = r"(?s)^(?=.*[^A-Za-z]).{8,}$"
#: Prefixes of keys that well-known services hand out, and values that stand for a key in examples.
SERVICE_KEY = r"^(AKIA|ASIA|ghp_|gho_|github_pat_|glpat-|xox[abprs]-|sk_live_|AIza)[A-Za-z0-9_\-]{12,}$"
PLACEHOLDER = r"(?i)(example|placeholder|changeme|your.?(key|token|secret)|x{6,}|0{8,}|1234567890|^(null|none|true|false|\*+)$|^[$<{])"
#: Mail addresses, plain numbers, host names and paths.
#: Groups repeat possessively: without a way back, a very long path doesn't exhaust the stack.
ADDRESS = r"^[\w.+\-]+@[\w.\-]+$|^[0-9.\-]+$|^[\w\-]++(?:\.[\w\-]++)++$|^[\w.\-]*+(?:/[\w.\-]++){2,}+$"
#: Labelled findings that the forest is trained on, and how many words count as common.
TRAINING_FINDINGS, DICTIONARY_WORDS = 20_000, 300
FEATURES = ["length", "digits", "changes", "distinct", "covered", "address", "announced", "assigned", "named"]


def find_candidates(docs: DataFrame) -> DataFrame:
    """A row for each place (from 0) of a candidate: the columns of docs but text, finding, place and before, the text that leads to it.

    A text is a row of gaps and findings, and their lengths add up to the places.
    The sums are taken in groups, because adding to one long array copies it
    every time. Of the text before a finding no more is kept than the gap and the
    finding and gap before that.
    """
    found = docs.withColumns({"_found": F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)), "_between": F.split("text", CANDIDATE, -1)})
    steps = "zip_with(slice(_between, 1, size(_found)), _found, (gap, finding) -> struct(length(gap) AS gap, length(finding) AS size))"
    groups = found.where("size(_found) > 0").withColumn("_steps", F.expr(steps)).withColumn(
        "_groups", F.expr(f"transform(sequence(0, (size(_steps) - 1) div {GROUP}), g -> slice(_steps, g * {GROUP} + 1, {GROUP}))"))

    def running(items: str, start: str, size: str, gap: str) -> str:
        """Where each item begins, after its gap."""
        return f"""aggregate({items}, struct({start} AS at, CAST(array() AS array<int>) AS places),
            (s, x) -> struct(s.at + {gap} + {size} AS at, array_append(s.places, s.at + {gap}) AS places), s -> s.places)"""

    starts = running("_groups", "0", "aggregate(x, 0, (n, y) -> n + y.gap + y.size)", "0")
    places = f"flatten(zip_with(_groups, {starts}, (g, start) -> {running('g', 'start', 'x.size', 'x.gap')}))"
    tail = f"x -> right(x, {CONTEXT})"
    rows = groups.withColumns({
        "_place": F.expr(places),
        "_gap": F.expr(f"transform(slice(_between, 1, size(_found)), {tail})"),
        "_last": F.expr(f"concat(array(''), transform(slice(_found, 1, size(_found) - 1), {tail}))"),
    }).withColumn("_earlier", F.expr("concat(array(''), slice(_gap, 1, size(_gap) - 1))"))
    rows = rows.select(*(c for c in docs.columns if c != "text"), F.explode(F.arrays_zip("_found", "_place", "_gap", "_last", "_earlier")).alias("_x"))
    before = F.right(F.concat("_x._earlier", "_x._last", "_x._gap"), F.lit(CONTEXT))
    return rows.select(*(c for c in docs.columns if c != "text"), F.col("_x._found").alias("finding"), F.col("_x._place").alias("place"), before.alias("before"))


def common_words(docs: DataFrame) -> list[str]:
    """The commonest words of four letters and more in all texts."""
    words = docs.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\b[a-z]{4,}\b"), F.lit(0))).alias("word"))
    return [r["word"] for r in words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS).collect()]


def with_features(findings: DataFrame, words: list[str]) -> DataFrame:
    """Add what the forest judges a finding by."""
    finding, length = F.col("finding"), F.length("finding")
    without = lambda pattern: F.length(F.regexp_replace(F.lower("finding"), pattern, ""))
    return findings.withColumns({
        "length": length.cast("double"),
        "digits": 1 - F.length(F.regexp_replace("finding", "[0-9]", "")) / length,
        "changes": F.size(F.regexp_extract_all("finding", F.lit("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"), F.lit(0))) / length,
        "distinct": F.size(F.array_distinct(F.split("finding", ""))) / length,
        "covered": 1 - without("|".join(words)) / length if words else F.lit(0.0),
        "address": finding.rlike(ADDRESS).cast("double"),
        "announced": F.col("before").rlike(NAMES).cast("double"),
        "assigned": F.col("before").rlike("[=:]\\s*[\"']?$").cast("double"),
        "named": F.col("before").rlike(NAMED).cast("double"),
    })


def evident_label() -> Column:
    """1 or 0 where a finding's form settles whether it is a credential; else null."""
    return (F.when(F.col("finding").rlike(PLACEHOLDER), 0)
            .when(F.col("finding").rlike(SERVICE_KEY) | F.col("before").rlike(NAMED), 1)
            .when(F.col("finding").rlike(ADDRESS), 0))


def train_forest(findings: DataFrame) -> PipelineModel | None:
    """Fit the forest on a bounded sample of findings with a label of 0 or 1; without both there is no model."""
    known = findings.where("label IS NOT NULL").orderBy(F.xxhash64("finding"), "doc_id").limit(TRAINING_FINDINGS)
    known = stored(known.select(*FEATURES, F.col("label").cast("double").alias("label")), "labelled-findings")
    if known.select("label").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(numTrees=30, maxDepth=6, seed=7, featuresCol="features", labelCol="label")
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(known)


def scan_secrets(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """Credentials in whole texts, a row for each place: doc_id, place, finding and score (0.5 to 1).

    labelled holds reviewed findings (doc_id, finding, before, label) to train
    on. Without it the findings whose form settles the matter train the forest:
    keys of well-known services and values assigned to a credential's name
    against numbers, addresses, paths and placeholders. Where training lacks one of both
    classes, that rule decides alone. A null or empty text has no findings.
    """
    return judge_findings(docs.select("doc_id", "text"), labelled).select("doc_id", "place", "finding", "score")


def judge_findings(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """The credentials of scan_secrets, with all columns of docs but text."""
    words = common_words(docs)
    findings = with_features(find_candidates(docs), words).withColumn("label", evident_label())
    model = train_forest(findings if labelled is None else with_features(labelled, words))
    if model is None:
        return findings.where("label = 1").withColumn("score", F.lit(1.0))
    judged = model.transform(findings.drop("label")).withColumn("score", vector_to_array("probability")[1])
    return judged.where("score >= 0.5")


def remove_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """The documents with every credential found replaced by a mask; all else stays as it is.

    A credential that is found at one place is masked at all places of its text,
    unless it is so short or plain that the others may be ordinary words. Rows
    are told apart by doc_id and text, so those without a doc_id are masked too.
    """
    keyed = docs.withColumn("_key", F.sha2(F.concat_ws(" ", F.col("doc_id").cast("string"), "text"), 256))
    found = judge_findings(keyed.select("doc_id", "_key", "text")).groupBy("_key").agg(
        F.sort_array(F.collect_set(F.struct("place", "finding")), asc=False).alias("_found"))
    there = f"aggregate(_found, text, (t, f) -> overlay(t PLACING '{mask}' FROM f.place + 1 FOR length(f.finding)))"
    others = f"array_sort(array_distinct(transform(filter(_found, f -> f.finding RLIKE r'{UNMISTAKABLE}'), f -> struct(-length(f.finding) AS size, f.finding))))"
    cleaned = F.expr(f"aggregate({others}, {there}, (t, f) -> replace(t, f.finding, '{mask}'))")
    joined = keyed.join(found, "_key", "left").withColumn("text", F.when(F.col("_found").isNull(), F.col("text")).otherwise(cleaned))
    return joined.select(*docs.columns)
