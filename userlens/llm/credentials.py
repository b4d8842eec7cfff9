"""Find and mask secrets in texts, with built-in Spark expressions only.

Patterns find the known forms: assignments to names such as token or
password, access keys and long hexadecimal strings.  For all other strings
two character Markov models, one of random strings and one of ordinary
identifiers, say which of them is likelier to have made a string.  A run of
key characters counts as a secret if the log-likelihood ratio of its
character pairs favours the random model clearly.

Positions are in characters (code points), ends exclusive.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from userlens.sources.tables import table_path

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEXADECIMAL = r"[0-9a-f]{24,}"
#: Runs of key characters that the Markov models judge.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
#: The same where other matches are blanked with zero characters; what is left of a run beside them may be short.
CANDIDATE_OR_REST = CANDIDATE + r"|(?<=\x00)[A-Za-z0-9+/_=-]++|[A-Za-z0-9+/_=-]++(?=\x00)"
SHORTEST_VALUE = 6
KINDS = ("assign", "access", "hex", "random")

#: Characters that the models tell apart; every other one counts as the last place after them.
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
#: Log-likelihood ratio, in nats, from which on a string is a secret.
LEAST_RATIO = 12.0

#: Words that the sample of ordinary identifiers is put together from.
IDENTIFIER_WORDS = """
    account action active address admin alert animal answer archive article array async author average balance banner
    batch before between binary board border bridge browser budget buffer button cache calendar camera capital
    category center change channel chapter character children client cluster column comment common company complete
    component config connection container content context control counter country create current customer database
    default delete delivery department description design detail device dialog different direction directory display
    document domain download driver editor education element employee enable energy engine entity error event example
    execute export factory feature field filter folder footer format forward function gallery general generate global
    government graphic group handler header height history homepage identifier image import index information initial
    input instance interface internal international invoice journal keyboard knowledge language layout library license
    listener location logger machine manager market material maximum measure member memory message method minimum
    mobile model module monitor movement native network normal notification number object operation option order
    organization output package parameter parent partner password payment people performance permission person picture
    platform player plugin position preview previous primary printer private process product profile program project
    property protocol provider public quality quantity question random reader record reference region register release
    remote render report request resource response result return review right river sample schedule schema school
    screen script search season secondary section security select sequence server service session setting simple single
    software source special standard start state static station status storage stream string structure student style
    subject summary support switch system table target template temporary terminal theater thread through ticket title
    toggle toolbar traffic transaction transfer translation travel universal update upload username utility validate
    value variable vector version video view virtual visible volume warning weather website widget window winter without
    worker workflow worksheet writer yellow zone
    über straße mädchen größe haben werden nicht einer können bibliothek geschwindigkeit verarbeitung
    mañana también información corazón ciudad desarrollo aplicación était être après première développement bibliothèque
""".split()


def labelled_strings(spark: SparkSession, rows: int = 4000) -> DataFrame:
    """(string, random): samples to learn from, the same on every run.

    Random strings are digests in both kinds of base 64, in hexadecimal and
    in letters and digits only.  Ordinary ones are two to four words as camelCase,
    snake_case, kebab-case, paths or plain compounds, some with a
    number, and lines of one repeated character.
    """
    number = F.col("id")
    digest = F.sha2(F.concat(F.lit("sample"), number.cast("string")), 256)
    encoded = F.base64(F.unhex(digest))
    random = F.element_at(F.array(encoded, digest, F.regexp_replace(encoded, "[+/=]", ""), F.translate(encoded, "+/=", "-_")),
                          (number % 4 + 1).cast("int"))
    words = F.array(*map(F.lit, IDENTIFIER_WORDS))
    pick = F.transform(F.sequence(F.lit(1), (number % 3 + 2).cast("int")), lambda i: F.element_at(
        words, (F.pmod(F.xxhash64(number, i), F.lit(len(IDENTIFIER_WORDS))) + 1).cast("int")))
    camel = F.array_join(F.transform(pick, F.initcap), "")
    ordinary = F.element_at(F.array(
        camel, F.array_join(pick, "_"), F.array_join(pick, "-"), F.array_join(pick, "/"), F.array_join(pick, ""),
        F.upper(F.array_join(pick, "_")), F.concat(F.array_join(pick, "_"), F.lit("_"), (number % 2030).cast("string")),
        F.repeat(F.substring(F.lit(ALPHABET), (number % len(ALPHABET) + 1).cast("int"), F.lit(1)), F.lit(24))),
        (number % 8 + 1).cast("int"))
    ids = spark.range(rows)
    return ids.select(random.alias("string"), F.lit(True).alias("random")).unionAll(
        ids.select(ordinary.alias("string"), F.lit(False).alias("random")))


def place(character: Column) -> Column:
    """A character's number in the alphabet, from 0; others share the last one."""
    found = F.instr(F.lit(ALPHABET), character)
    return F.when(found > 0, found - 1).otherwise(F.lit(len(ALPHABET)))


def pairs(string: Column) -> Column:
    """The numbers of a string's character pairs, none if it has one character."""
    size = len(ALPHABET) + 1
    overlapping = F.regexp_extract_all(string, F.lit("(?s)(?=(..))"), F.lit(1))
    return F.transform(overlapping, lambda two: place(F.substring(two, 1, 1)) * size + place(F.substring(two, 2, 1)))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed a single time, even if an inner function looks at it for each element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def train_pair_ratios(samples: DataFrame) -> list[float]:
    """Per character pair, the log ratio of its chance after its first character, random over ordinary.

    ``samples`` has (string, random).  Counts start at one half, so a pair
    that neither model has seen says nothing.  The result has one number per
    pair of the alphabet, however many samples there are.
    """
    size = len(ALPHABET) + 1
    counted = samples.select("random", F.explode(pairs(F.col("string"))).alias("pair")).groupBy("random", "pair").count()
    counts = {True: [0.5] * size ** 2, False: [0.5] * size ** 2}
    for row in counted.collect():
        counts[row["random"]][row["pair"]] += row["count"]
    ratios = []
    for first in range(size):
        row = slice(first * size, (first + 1) * size)
        random, ordinary = counts[True][row], counts[False][row]
        ratios += [math.log(r / sum(random)) - math.log(o / sum(ordinary)) for r, o in zip(random, ordinary, strict=True)]
    return ratios


def spans(text: Column, found: Column, pattern: str, kind: str) -> Column:
    """(start, kind number, end, string) of each match of a pattern; NULL if there is none.

    ``found`` has the matches.  Only texts with matches are split at them,
    to add up the lengths of what comes before each.
    """
    return F.when(F.size(found) > 0, once(F.split(text, pattern, -1), lambda around: placed(found, around, kind)))


def placed(found: Column, around: Column, kind: str) -> Column:
    """The spans of matches, given the texts around them (one more)."""
    none = F.array().cast("array<int>")
    starts = F.aggregate(
        F.sequence(F.lit(1), F.size(found)),
        F.struct(F.lit(0).alias("at"), none.alias("starts")),
        lambda so_far, i: F.struct(
            (so_far["at"] + F.length(F.element_at(around, i)) + F.length(F.element_at(found, i))).alias("at"),
            F.concat(so_far["starts"], F.array(so_far["at"] + F.length(F.element_at(around, i)))).alias("starts")),
        lambda all_: all_["starts"])
    return F.zip_with(starts, found, lambda start, string: F.struct(
        start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), (start + F.length(string)).alias("end"),
        string.alias("string")))


def blanked(text: Column, known: Column) -> Column:
    """The text with zero characters in place of such spans, which are sorted by start; all other places stay the same."""
    return F.aggregate(
        known, F.struct(F.lit(0).alias("at"), F.lit("").alias("done")), lambda so_far, s: F.struct(
            F.greatest(so_far["at"], s["end"]).alias("at"),
            F.concat(so_far["done"], F.substring(text, so_far["at"] + 1, s["start"] - so_far["at"]),
                     F.repeat(F.lit("\0"), s["end"] - F.greatest(so_far["at"], s["start"]))).alias("done")),
        lambda end: F.concat(end["done"], F.substring(text, end["at"] + 1, F.length(text))))


def find_secrets(docs: DataFrame, ratios: list[float], text: str = "text") -> DataFrame:
    """Add ``secrets``: an array of (start, kind, end, string) by start and kind.

    ``kind`` is a place in KINDS.  Matches of one kind do not overlap; random
    strings are looked for outside the matches of the other kinds.  A NULL
    text has no secrets.  An input column named secrets is replaced.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    size = len(ALPHABET) + 1
    table = F.array(*[F.lit(round(r, 4)) for r in ratios])
    value = lambda string: F.regexp_extract(string, ASSIGNMENT, 2)
    ratio = lambda string: F.aggregate(pairs(string), F.lit(0.0), lambda total, pair: total + F.element_at(table, pair + 1))
    assert len(ratios) == size ** 2
    empty = F.array().cast("array<struct<start:int,kind:int,end:int,string:string>>")
    patterns = dict(zip(KINDS, (ASSIGNMENT, ACCESS_KEY, HEXADECIMAL, CANDIDATE), strict=True))
    found = docs.drop("secrets").withColumns({
        f"_{kind}": F.regexp_extract_all(content, F.lit(pattern), F.lit(0)) for kind, pattern in patterns.items()})
    by_kind = {kind: spans(content, F.col(f"_{kind}"), pattern, kind) for kind, pattern in patterns.items()}
    known = found.withColumn("_known", F.array_sort(F.concat(
        F.coalesce(F.filter(by_kind["assign"], lambda s: F.length(value(s["string"])) >= SHORTEST_VALUE), empty),
        F.coalesce(by_kind["access"], empty), F.coalesce(by_kind["hex"], empty))))
    rest = known.withColumn("_rest", F.when(F.size("_known") > 0, blanked(content, F.col("_known")))).withColumn(
        "_parts", F.regexp_extract_all("_rest", F.lit(CANDIDATE_OR_REST), F.lit(0)))
    random = F.when(F.size("_known") > 0, spans(F.col("_rest"), F.col("_parts"), CANDIDATE_OR_REST, "random")).otherwise(by_kind["random"])
    other = F.filter(random, lambda s: ratio(s["string"]) >= LEAST_RATIO)
    return (rest.withColumn("secrets", F.array_sort(F.concat("_known", F.coalesce(other, empty))))
            .drop("_known", "_rest", "_parts", *[f"_{kind}" for kind in patterns]))


def mask_secrets(docs: DataFrame, ratios: list[float], text: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in its text replaced by ``mask``; overlapping ones are replaced together."""
    found = find_secrets(docs, ratios, text)
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))
    masked = F.aggregate(
        "secrets", start, lambda so_far, s: F.struct(
            F.greatest(so_far["at"], s["end"]).alias("at"),
            F.when(s["start"] >= so_far["at"], F.concat(
                so_far["done"], F.substring(F.col(text), so_far["at"] + 1, s["start"] - so_far["at"]), F.lit(mask)))
            .otherwise(so_far["done"]).alias("done")),
        lambda end: F.concat(end["done"], F.substring(F.col(text), end["at"] + 1, F.length(text))))
    return found.withColumn(text, F.when(F.size("secrets") > 0, masked).otherwise(F.col(text))).select(*docs.columns)


def listed_spans(secrets: Column) -> Column:
    """Secrets as kind:start:end, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(
        ":", F.element_at(kinds, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers and places of the secrets in every document."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    found = find_secrets(docs, train_pair_ratios(labelled_strings(spark))).select("doc_id", "secrets")
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    base = F.filter("secrets", lambda s: s["kind"] != KINDS.index("random"))
    return found.select("doc_id", number("assign").alias("n_assign"), number("access").alias("n_access"),
                        number("hex").alias("n_hex"), F.sha2(listed_spans(base), 256).alias("base_sha256"),
                        listed_spans(F.col("secrets")).alias("spans"), number("random").alias("n_random"))
