"""Finding credentials in text, with a random forest against false alarms.

Patterns gather candidates: values with digits, values assigned to a name, and
private-key blocks. Most of them are harmless (card and phone numbers, digests,
identifiers, placeholders), so a random forest trained on labelled findings
weighs each candidate's length, character transitions and dictionary coverage,
the path it was found under and the words beside it.

Everything runs as DataFrame expressions and Spark's own forest, without Python
in the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Model, Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_WITH_DIGIT = r"(?<![A-Za-z0-9+/_\-])(?=[A-Za-z+/_\-]*+[0-9])[A-Za-z0-9+/_\-]{12,}={0,2}"
_ASSIGNED = r"""[A-Za-z_]["']?\s?[=:]\s?["']?([A-Za-z0-9+/_\-!#$%&*@.]{8,}={0,2})"""
_KEY_BLOCK = r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----[^-]+-----END [A-Z ]{0,30}PRIVATE KEY-----"
#: Characters kept before a candidate.
CONTEXT = 32

#: Words that make up names, paths and placeholders rather than random values.
DICTIONARY = ("access", "account", "address", "admin", "change", "client", "code", "com", "config", "content", "data",
              "default", "dummy", "example", "file", "html", "http", "https", "image", "index", "insert", "local", "name",
              "number", "page", "password", "path", "placeholder", "public", "sample", "secret", "section", "server",
              "table", "test", "token", "user", "value", "version", "www", "your")
_CREDENTIAL_WORDS = r"(?i)(password|passwd|passphrase|pwd|secret|token|api.?key|access.?key|private.?key|credential|auth|bearer)"
_HARMLESS_WORDS = r"(?i)(sha-?\d*|md5|digest|checksum|commit|hash|revision|uuid|guid|isbn|order|invoice|card|phone|build)\W*$"
_TEST_PATH = r"(?i)(test|spec|example|sample|fixture|mock|doc)"

FEATURES = ("size", "digits", "upper", "transitions", "variety", "dictionary", "hex", "issuer", "key_block",
            "credential_word", "harmless_word", "assigned", "test_path")


def _features() -> dict[str, Column]:
    value, before = F.col("value"), F.col("before")
    size = F.length(value)
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[0-9]+", "0"), "[a-z]+", "a"), "[A-Z]+", "A")
    flag = lambda condition: F.coalesce(condition, F.lit(False)).cast("double")
    share = lambda rest: 1 - F.length(rest) / size
    return {
        "size": F.least(size, F.lit(100)).cast("double"),
        "digits": share(F.regexp_replace(value, "[0-9]", "")),
        "upper": share(F.regexp_replace(value, "[A-Z]", "")),
        "transitions": F.length(kinds) / size,
        "variety": F.size(F.array_distinct(F.split(value, ""))) / F.least(size, F.lit(40)),
        "dictionary": share(F.regexp_replace(F.lower(value), "|".join(DICTIONARY), "")),
        "hex": flag(value.rlike("^[0-9a-f]+$")),
        "issuer": flag(value.rlike(r"^(AKIA|ASIA|ghp_|gho_|ghs_|github_pat_|glpat-|xox[abp]-|sk_live_|rk_live_|AIza|npm_|eyJ)")),
        "key_block": flag(value.startswith("-----BEGIN")),
        "credential_word": flag(before.rlike(_CREDENTIAL_WORDS + r"\W{0,12}$")),
        "harmless_word": flag(before.rlike(_HARMLESS_WORDS)),
        "assigned": flag(before.rlike(r"""[=:]\s?["']?$""")),
        "test_path": flag(F.col("path").rlike(_TEST_PATH)),
    }


def labelled_findings(spark: SparkSession, count: int = 3_000) -> DataFrame:
    """Made-up findings to train on: ``path``, ``before``, ``value`` and ``label``
    (1: a credential). No value is a real credential; each is cut from digests of
    the row number."""
    n = F.col("id").cast("string")
    hexed = F.concat(F.sha2(n, 256), F.md5(n))
    mixed = F.regexp_replace(F.base64(F.unhex(hexed)), "[+/=]", "x")
    digits = F.translate(hexed, "abcdef", "123456")
    word = F.element_at(F.array(*map(F.lit, DICTIONARY)), (F.pmod(F.xxhash64("id"), F.lit(len(DICTIONARY))) + 1).cast("int"))
    name = lambda *names: F.element_at(F.array(*map(F.lit, names)), (F.pmod(F.hash("id"), F.lit(len(names))) + 1).cast("int"))
    size = F.pmod(F.hash(n), F.lit(24)).cast("int")
    plain = name("and then ", "", "see ", "with the ", "of it. ", "is ")
    secret = name("password=", "token = \"", "api_key: ", "secret=", "Authorization: Bearer ", "\"passwd\": \"", "access_key = ", "pwd: ")
    kinds = [
        (1, plain, F.concat(F.lit("AKIA"), F.upper(F.substring(mixed, 1, 16)))),
        (1, plain, F.concat(name("ghp_", "glpat-", "xoxb-", "sk_live_", "AIza", "npm_", "eyJ"), F.substring(mixed, F.lit(1), size + 20))),
        (1, secret, F.substring(hexed, F.lit(1), size + 16)),
        (1, secret, F.substring(mixed, F.lit(1), size + 10)),
        (1, secret, F.concat(F.substring(mixed, 1, 7), name("!", "$", "#", "_", "9"), F.substring(mixed, 9, 6))),
        (1, plain, F.concat(F.lit("-----BEGIN RSA PRIVATE KEY-----"), mixed, F.lit("-----END RSA PRIVATE KEY-----"))),
        (0, plain, F.substring(digits, F.lit(1), size % 8 + 12)),
        (0, name("card ", "phone: ", "order=", "invoice: ", "isbn ", "id: "), F.substring(digits, F.lit(1), size % 8 + 12)),
        (0, name("sha256:", "commit ", "md5=", "checksum: ", "digest ", "revision: ", "uuid="), F.substring(hexed, F.lit(1), size + 16)),
        (0, plain, F.concat_ws("-", F.substring(hexed, 1, 8), F.substring(hexed, 9, 4), F.substring(hexed, 13, 4), F.substring(hexed, 17, 12))),
        (0, plain, F.concat(word, name("/", "_", "-"), name("page", "img", "v2", "2024", "chapter"), F.substring(digits, 1, 4))),
        (0, secret, F.concat(name("your", "example", "changeme", "placeholder", "test", "sample"), name("_", "-", ""), word)),
        (0, name("title: ", "path=", "name: \"", "href=", "time: "), F.concat(word, name("/", "-", "."), name("index", "content", "version1", "section2"))),
    ]
    kind = F.pmod(F.col("id"), F.lit(len(kinds)))
    choose = lambda k: reduce(lambda w, i: w.when(kind == i, kinds[i][k] if k else F.lit(kinds[i][k])),
                              range(1, len(kinds)), F.when(kind == 0, kinds[0][k] if k else F.lit(kinds[0][k])))
    return spark.range(0, count, 1, 2).select(name("src/app", "web", "crawl", "tests/data", "docs").alias("path"),
                                              choose(1).alias("before"), choose(2).alias("value"),
                                              choose(0).cast("double").alias("label"))


def fit_forest(findings: DataFrame, trees: int = 20, depth: int = 7) -> Model:
    """A forest from labelled findings with ``path``, ``before``, ``value`` and ``label``."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=5, featureSubsetStrategy="0.5"),
    ]).fit(findings.select("label", *(c.alias(n) for n, c in _features().items())))


def _matches(text: Column, pattern: str, group: int) -> Column:
    """What a pattern finds in a text, in order. The value, group ``group``, ends
    each match. ``step`` counts the characters since the end of the match before,
    and ``lead`` and ``tail`` are the last ones before and up to that end."""
    found = F.arrays_zip(F.split(text, pattern).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    return F.transform(found, lambda m, at: F.struct(
        F.lit(pattern).alias("pattern"), at.alias("at"), m["value"].alias("value"),
        (F.length(m["gap"]) + F.length(m["match"])).alias("step"),
        F.right(F.concat(m["gap"], F.left(m["match"], F.length(m["match"]) - F.length(m["value"]))), F.lit(CONTEXT)).alias("lead"),
        F.right(m["match"], F.lit(CONTEXT)).alias("tail")))


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """Each candidate of a text, once for every place where a pattern finds it
    (``start``: characters before it), with the text before it. ``row`` tells
    repeated rows apart.

    A text is read a fixed number of times, however many candidates it holds:
    places are added up from what lies between the matches.
    """
    text = F.col("_text")
    found = (docs.select(F.col(id_col).alias("doc_id"), F.col(path_col).cast("string").alias("path"),
                         F.col(text_col).alias("_text"), F.xxhash64(text_col).alias("text_hash"),
                         F.monotonically_increasing_id().alias("row"))
             .select("row", "doc_id", "text_hash", "path", F.inline(F.concat(
                 _matches(text, _KEY_BLOCK, 0), _matches(text, _WITH_DIGIT, 0), _matches(text, _ASSIGNED, 1))))
             .where("value is not null").repartition("row"))
    in_order = Window.partitionBy("row", "pattern").orderBy("at")
    return (found.withColumns({
        "start": F.sum("step").over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - F.length("value"),
        "before": F.right(F.concat(F.lag("tail", 1, "").over(in_order), "lead"), F.lit(CONTEXT))})
        .groupBy("row", "doc_id", "text_hash", "path", "value", "start").agg(F.max("before").alias("before")))


def find_credentials(docs: DataFrame, forest: Model | None = None, threshold: float = 0.5, id_col: str = "doc_id",
                     text_col: str = "text", path_col: str = "source") -> DataFrame:
    """One row per place of a credential: the id, ``text_hash`` (tells texts of one
    id apart), ``path``, ``value``, ``start`` and ``probability``.

    Each place is judged by the words before it. A value that is a credential in
    one place is reported wherever a pattern finds it in the text, with its
    highest probability.

    Null and empty texts have none; a null path is like an unknown one. Repeated
    rows are reported as often as they occur. Without a ``forest`` one is trained
    on made-up findings.
    """
    forest = forest or fit_forest(labelled_findings(docs.sparkSession))
    judged = forest.transform(candidates(docs, id_col, text_col, path_col).withColumns(_features()))
    highest = F.max(vector_to_array("probability")[1]).over(Window.partitionBy("row", "value"))
    return (judged.select(F.col("doc_id").alias(id_col), "text_hash", "path", "value", "start", highest.alias("probability"))
            .where(F.col("probability") >= threshold))


def redact_credentials(docs: DataFrame, forest: Model | None = None, threshold: float = 0.5,
                       mark: str = "[credential removed]") -> DataFrame:
    """``docs`` (with ``doc_id``, ``text`` and ``source``) where every credential is
    replaced by ``mark``, with all rows and columns."""
    found = (find_credentials(docs, forest, threshold).groupBy("text_hash")
             .agg(F.collect_set("value").alias("values")))
    # Longer values first: one credential may be the start of another.
    longest_first = F.sort_array(F.transform("values", lambda v: F.struct(F.length(v).alias("n"), v.alias("v"))), asc=False)
    clean = F.aggregate(longest_first, F.col("row.text"), lambda text, c: F.replace(text, c["v"], F.lit(mark)))
    rows = docs.select(F.struct("*").alias("row"))             # keeps its columns apart from those found
    return (rows.join(found, F.xxhash64("row.text") == F.col("text_hash"), "left")
            .select(F.when(F.col("values").isNull(), F.col("row")).otherwise(F.col("row").withField("text", clean)).alias("row"))
            .select("row.*"))
