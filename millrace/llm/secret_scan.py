"""Secrets in texts, with a random forest that removes false positives.

Patterns find long strings with digits, of which most are addresses, numbers
and names, and whatever is assigned to a credential's name, be it short or a
word.  A random forest tells keys and passwords from the others by length,
changes between kinds of characters, covered dictionary words, whether the
string is part of a path or address, and the words before it.

The forest learns from labelled findings.  Where nobody has labelled any,
``known_findings`` labels those that a corpus itself settles: strings in an
issuer's format or assigned to a credential's name are secrets, addresses and
named hashes are not.

Everything runs as Spark SQL expressions inside each row; the fitted forest
becomes one, too, so texts are neither shuffled nor exploded to be cleaned.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, functions as F

from millrace.session import materialize, work_dir

#: A run of twelve or more characters, one of them a digit, between spaces, quotes, brackets or signs of assignment.
LONG = r"""(?<![^\s"'`<>=:,;(){}\[\]])(?=[^\s"'`<>=:,;(){}\[\]0-9]*[0-9])[^\s"'`<>=:,;(){}\[\]]{12,}"""
#: The name of a credential, alone or with a number or further words (``password2``, ``token_prod``, ``secretValue``).
CREDENTIAL = (r"(?i:pass(?:word|wd|wort|phrase|code)s?|contraseña|pwd|secrets?|token|(?:api|access|private).?key|credentials?|auth|bearer)"
              r"(?:\d{0,9}|[_-][\w-]{0,40}|(?<=[a-z])[A-Z]\w{0,40})")
#: The place behind such a name and a sign of assignment; the first three parts only save time.
ASSIGNED = (r"""(?<=[=:>"'`\\ \t])(?<![^=:>"'`\\ \t][ \t])(?<=[=:]>?[ \t]{0,40}\\?["'`]?)(?<=""" + CREDENTIAL + r"""\\?["'`]?[ \t]{0,40}[=:]{1,2}>?[ \t]{0,40}\\?["'`]?)""")
#: An assigned value: all between its quotes, or else up to a space, a closing quote or tag, or the next assignment.
VALUE = (r"""(?:(?<=(?<!\\)")(?:[^"\\\r\n]|\\.)++(?=")|(?<=(?<!\\)')(?:[^'\\\r\n]|\\.)++(?=')|(?<=`)[^`\r\n]++(?=`)"""
         r"""|(?![.,;:)\]}>]*+(?:\s|\z))[^\s"'`\\]\S*?"""
         r"""(?=[.,;:)\]}>]*+(?:\s|\z)|\\?["'`](?:[\s.,;:)\]}>]|\z)|[;,&][\w.-]+["'`]?[=:]|</?\w))""")
CANDIDATE = f"{ASSIGNED}{VALUE}|{LONG}"
#: Values that stand for a credential without being one.
PLACEHOLDER = (r"(?i)^(null|none|nil|undefined|true|false|str|string|text|required|optional|changeme|placeholder|[x*.•_-]+"
               r"|[$%]?[{<(\[].*|\$\w+|%\w|(self|this|os|process|config|settings|env|args|request)[.\[].*|\w+\(.*)$")
#: Words and numbers, which tell nothing without the name before them.
PLAIN = r"^(\p{L}\p{Ll}*|\p{Lu}+|\d+)$"
#: Public formats of issued keys.
ISSUED = (r"^((AKIA|ASIA)[0-9A-Z]{16}|gh[opsu]_[0-9A-Za-z]{36}|glpat-[0-9A-Za-z_-]{20}|xox[abpr]-[0-9A-Za-z-]{10,}"
          r"|AIza[0-9A-Za-z_-]{35}|[sr]k_live_[0-9A-Za-z]{16,}|eyJ[0-9A-Za-z_-]{10,}\.eyJ[0-9A-Za-z_.-]+)[.!?]*$")
#: Words before a secret, and words before a string that only looks like one.
NAMES = r"password|passwd|passwort|contraseña|pwd|secret|token|api.?key|access.?key|private.?key|credential|auth|bearer"
OTHER_NAMES = r"sha.?\d*|md5|hash|digest|checksum|commit|revision|uuid|isbn|doi|order|invoice|ticket|version|serial|etag"
ADDRESS = r"^(\S+@\S+\.\S+|(\d{1,3}\.){3}\d{1,3}|(www\.|([a-z]+:)?//)\S+|[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[\d.,/+-]+)[.!?]*$"
#: Words that people put into names, addresses and placeholders, not generators into keys.
DICTIONARY = ("example", "sample", "test", "demo", "user", "name", "mail", "page", "index", "image", "file", "data", "report",
              "version", "release", "build", "site", "blog", "news", "html", "http", "https", "www", "com", "org", "net", "the",
              "and", "for", "with", "from", "your", "changeme", "placeholder", "default", "number", "item", "part", "room",
              "null", "none", "undefined", "true", "false", "string", "required", "optional")
BEFORE = 40
FEATURES = ("length", "changes", "digits", "distinct", "dictionary", "in_path", "named", "otherwise_named", "assigned")


@dataclass(frozen=True)
class Forest:
    """A fitted forest as a SQL expression over a finding ``f``: the share of trees that see a secret."""

    expression: str


def findings(text: Column, dictionary: tuple[str, ...] = DICTIONARY) -> Column:
    """All candidates of a text in their order, repeated ones too: secret, start (from 1), before and the forest's features."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    words = "(?i)" + "|".join(sorted(dictionary, key=len, reverse=True)) if dictionary else "(?!)"

    def follow(seen: Column, piece: Column) -> Column:
        """Go on over the next piece of the text; every second one is a candidate."""
        place = F.struct(piece.alias("secret"), (seen["end"] + 1).alias("start"), seen["tail"].alias("before"))
        return F.struct((seen["end"] + F.length(piece)).alias("end"), F.right(F.concat(seen["tail"], piece), F.lit(BEFORE)).alias("tail"),
                        F.when(seen["found"], F.concat(seen["places"], F.array(place))).otherwise(seen["places"]).alias("places"),
                        (~seen["found"]).alias("found"))

    def features(f: Column) -> Column:
        found, before = f["secret"], f["before"]
        length = F.length(found)
        kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(found, "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0")
        number = lambda flag: flag.cast("double")
        return F.struct(
            found.alias("secret"), f["start"].alias("start"), before.alias("before"), length.cast("double").alias("length"),
            (F.length(kinds) / length).alias("changes"), (1 - F.length(F.regexp_replace(found, "[0-9]", "")) / length).alias("digits"),
            (F.size(F.array_distinct(F.split(found, ""))) / length).alias("distinct"),
            (1 - F.length(F.regexp_replace(found, words, "")) / length).alias("dictionary"),
            number(found.rlike(ADDRESS) | found.rlike(r"[/\\@]|\.\w+\.") | before.rlike(r"[/\\@.]$")).alias("in_path"),
            number(before.rlike(f"(?i)({NAMES})")).alias("named"), number(before.rlike(f"(?i)\\b({OTHER_NAMES})\\b")).alias("otherwise_named"),
            number(before.rlike(r"""[=:]>?\s*\\?["'`]?$""")).alias("assigned"))

    # Cutting at marks set around the candidates searches the text only once.  No text holds its own hash.
    mark = F.concat(F.lit("\x01"), F.hex(F.xxhash64(text)), F.lit("\x01"))
    pieces = F.split(F.regexp_replace(text, F.lit(CANDIDATE), F.concat(mark, F.lit("$0"), mark)), mark)
    start = F.struct(F.lit(0).alias("end"), F.lit("").alias("tail"),
                     F.array().cast("array<struct<secret:string,start:int,before:string>>").alias("places"), F.lit(False).alias("found"))
    return F.transform(F.aggregate(pieces, start, follow, lambda seen: seen["places"]), features)


def known_findings(found: DataFrame) -> DataFrame:
    """The findings whose nature their format or name settles, with ``label`` 1 for a secret and 0 for none."""
    named = F.col("before").rlike(f"""(?i)({NAMES})[\\w-]*\\\\?["'`]?\\s*[=:]{{1,2}}>?\\s*\\\\?["'`]?$""")
    unclear = named & F.col("secret").rlike(PLAIN) & (F.length("secret") >= 4)
    other = F.col("secret").rlike(ADDRESS) | F.col("before").rlike(f"""(?i)\\b({OTHER_NAMES})["'`]?\\s*[=:]?\\s*["'`]?$""")
    label = (F.when(F.col("secret").rlike(ISSUED), 1).when(named & F.col("secret").rlike(PLACEHOLDER), 0)
             .when(unclear, F.lit(None)).when(other, 0).when(named, 1))
    return found.withColumn("label", label).where("label is not null")


def scan(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per candidate of each document: the id and the fields of ``findings``."""
    return docs.select(F.col(f"`{id_column}`"), F.explode(findings(F.col(f"`{text_column}`"))).alias("_found")).select(
        F.col(f"`{id_column}`").alias("id"), "_found.*").withColumnRenamed("id", id_column)


def _sql(node) -> str:
    if node.getClass().getSimpleName() == "LeafNode":
        return str(node.prediction())
    split = node.split()
    return f"IF(f.{FEATURES[split.featureIndex()]} <= {split.threshold()!r}D, {_sql(node.leftChild())}, {_sql(node.rightChild())})"


def fit(labelled: DataFrame, sample: int = 20_000, trees: int = 20, depth: int = 6, seed: int = 1) -> Forest:
    """Fit a forest on labelled findings: the fields of ``findings`` and ``label``, 1 for secrets.

    Up to half of ``sample`` findings of each label are used, chosen by a hash.
    If only one label occurs, every finding gets it; without findings, those
    are secrets that a credential's name precedes.
    """
    order = [F.xxhash64("secret", "before"), "secret", "before"]
    chosen = [labelled.where(F.col("label") == c).orderBy(*order).limit(sample // 2) for c in (0, 1)]
    rows = materialize(chosen[0].unionByName(chosen[1]).select(*FEATURES, F.col("label").cast("double").alias("label")))
    seen = [r["label"] for r in rows.select("label").distinct().collect()]
    if len(seen) < 2:
        return Forest(str(float(seen[0])) if seen else "f.named")
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)
    model = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="onethird").fit(vectors)
    return Forest("(" + " + ".join(_sql(t._call_java("rootNode")) for t in model.trees) + f") / {trees}")


def fit_on_corpus(docs: DataFrame, text_column: str = "text", sample: int = 20_000) -> Forest:
    """Fit a forest on those findings of a corpus that ``known_findings`` can label."""
    found = docs.select(F.explode(findings(F.col(f"`{text_column}`"))).alias("f")).select("f.*")
    return fit(known_findings(found), sample)


def score(found: DataFrame, forest: Forest) -> DataFrame:
    """Add ``score``, the share of trees that see a secret, to rows with the fields of ``findings``."""
    return found.withColumn("_f", F.struct(*FEATURES)).withColumn(
        "score", F.expr(forest.expression.replace("f.", "_f.")).cast("double")).drop("_f")


def _free(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def redact(docs: DataFrame, forest: Forest, text_column: str = "text", mark: str = "[secret]", threshold: float = 0.5) -> DataFrame:
    """The rows with every secret in their text replaced by ``mark``; texts without one, null ones too, stay as they are.

    A string that is judged a secret in one place is replaced in all places of its text.  Plain words, numbers and
    values of under six characters are replaced only where they are assigned, as elsewhere they mean something else.
    """
    found = _free(docs, "_found")
    return _redact_found(docs.withColumn(found, findings(F.col(f"`{text_column}`"))), found, forest, text_column, mark, threshold)


def redact_corpus(docs: DataFrame, text_column: str = "text", mark: str = "[secret]", threshold: float = 0.5,
                  sample: int = 20_000) -> DataFrame:
    """``redact`` with a forest that learns from the rows' own clear findings.

    The texts are searched once: they are stored together with what was found, for the forest and for the replacement.
    """
    spark, found = docs.sparkSession, _free(docs, "_found")
    path = f"{work_dir(spark, 'secret-findings')}/texts"
    docs.withColumn(found, findings(F.col(f"`{text_column}`"))).write.parquet(path)
    stored = spark.read.parquet(path)
    forest = fit(known_findings(stored.select(F.explode(found).alias("f")).select("f.*")), sample)
    return _redact_found(stored, found, forest, text_column, mark, threshold)


def _redact_found(docs: DataFrame, found: str, forest: Forest, text_column: str, mark: str, threshold: float) -> DataFrame:
    """Replace the secrets among the findings in column ``found``, which is dropped."""
    name, chosen = F.col(f"`{text_column}`"), _free(docs, "_secrets")
    secrets = F.expr(f"array_distinct(transform(filter({found}, f -> {forest.expression} >= {threshold}), f -> f.secret))")

    def replaced(gap: Column, finding: Column) -> Column:
        return F.concat(gap, F.when(F.array_contains(chosen, finding["secret"]), F.lit(mark)).otherwise(
            F.coalesce(finding["secret"], F.lit(""))))

    def elsewhere(text: Column, secret: Column) -> Column:
        whole = F.concat(F.lit(r"(?<!\w)\Q"), F.replace(secret, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E(?!\w)"))
        return (F.when(secret.rlike(r"^(?=\D*\d)\S{12,}$"), F.replace(text, secret, F.lit(mark)))
                .when(secret.rlike(PLAIN) | (F.length(secret) < 6), text)
                .otherwise(F.regexp_replace(text, whole, F.lit(mark.replace("\\", r"\\").replace("$", r"\$")))))

    at_places = F.array_join(F.zip_with(F.split(name, CANDIDATE), F.col(found), replaced), "")
    # Longer secrets go first, as one may hold another.
    longest = F.array_sort(F.col(chosen), lambda a, b: F.length(b) - F.length(a))
    cleaned = F.aggregate(longest, at_places, elsewhere)
    return (docs.withColumn(chosen, secrets).withColumn(text_column, F.when(F.size(chosen) > 0, cleaned).otherwise(name))
            .select(*(f"`{c}`" for c in docs.columns if c != found)))
