"""Credentials in texts, judged by who else has them.

Patterns find strings that look like credentials. A string that many owners
have is an example from documentation or a default; one that a single owner has
looks live. So all candidates are counted over the whole corpus: by documents
and by distinct owners of their documents. Only hashes of the candidates are
stored and counted.

Places are code points, end exclusive. Everything is made of DataFrame
functions. Defined results: null and empty texts have no candidates; a missing
owner counts as one owner; rows with the same ``doc_id`` share their judgement.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import small_side, stage

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: A private key up to its END line. Without one it ends with its last line of base64; running text is no part of it.
PRIVATE_KEY = (r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:"
               r"[^-.]*+(?:(?:-(?!----)|\.(?!\s))[^-.]*+)*+-----END [A-Z ]{0,20}PRIVATE KEY-----"
               r"|(?:(?:\s|\\[nrt]|[\"'+,>|])*+[A-Z][A-Za-z-]{2,20}: [^\s\\]++)*+"
               r"(?:(?:\s|\\[nrt]|[\"'+,>|])*+[A-Za-z0-9+/]{20,}+={0,2})*+"
               r"(?:(?<=[A-Za-z0-9+/]{20})(?:\s|\\[nrt]|[\"'+,>|])++[A-Za-z0-9+/]++(?:={1,2}|(?=[\x20\t\r\"',]*(?:\n|\\|\z))))?)")
#: Searched and replaced in this order: a private key goes first, as others may match parts of it.
#: Pattern, the group that holds the credential, and a string that every match contains, if there is one.
PATTERNS = {
    "private_key": (PRIVATE_KEY, 0, "PRIVATE KEY-----"),
    "assign": (ASSIGN, 2, None),
    "access": ("AKIA[A-Z0-9]{16,}", 0, "AKIA"),
    "hex": ("[0-9a-f]{24,}", 0, None),
    "github": ("gh[opsru]_[A-Za-z0-9]{36,}", 0, "gh"),
    "slack": ("xox[abeoprs]-[A-Za-z0-9-]{10,}", 0, "xox"),
}
BASE_KINDS = ("assign", "access", "hex")
SHORTEST_ASSIGNED = 6
#: From this many owners on, a candidate is taken for an example that was copied.
COPIED_OWNERS = 3
SPANS = "array<struct<start:int,place:int,kind:string,end:int,fingerprint:string>>"
PART = 128


def _matches(text: Column, kind: str) -> Column:
    pattern, _, needed = PATTERNS[kind]
    possible = text.contains(needed) if needed else text.contains("=") | text.contains(":") if kind == "assign" else F.lit(True)
    return F.when(possible, F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))


def _fingerprint(match: Column, kind: str) -> Column:
    """A hash of the credential in a match; null if it is too short to be one."""
    pattern, group, _ = PATTERNS[kind]
    value = F.regexp_extract(match, pattern, group) if group else match
    return F.when(F.length(value) >= SHORTEST_ASSIGNED, F.sha2(value.cast("binary"), 256))


def _running(values: Column) -> Column:
    """The total of an array (``sum``) and its running totals (``all``)."""
    begin = F.struct(F.lit(0).alias("sum"), F.array().cast("array<int>").alias("all"))
    return F.aggregate(values, begin, lambda done, x: F.struct((done["sum"] + x).alias("sum"), F.concat(done["all"], F.array(done["sum"] + x)).alias("all")))


def _ends(lengths: Column) -> Column:
    """Running totals of a long array.

    An aggregate that appends copies its array each time. So totals are taken
    within parts of ``PART`` elements, then over the parts: the work for a text
    with many matches stays close to their number.
    """
    def in_parts(all_lengths: Column) -> Column:
        last = F.floor((F.size(all_lengths) - 1) / PART).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda k: _running(F.slice(all_lengths, k * PART + 1, PART)))

    def joined(parts: Column) -> Column:
        until = _running(F.transform(parts, lambda part: part["sum"]))["all"]
        return F.flatten(F.zip_with(parts, until, lambda part, end: F.transform(part["all"], lambda x: x + end - part["sum"])))

    # Arrays of one element, as a lambda's argument is worked out once for all its uses.
    return F.transform(F.transform(F.array(lengths), in_parts), joined)[0]


def _span(place: int, kind: str) -> Callable[[Column, Column], Column]:
    """A match and where it ends, as a candidate."""
    return lambda end, match: F.struct((end - F.char_length(match)).alias("start"), F.lit(place).alias("place"), F.lit(kind).alias("kind"),
                                       end.alias("end"), _fingerprint(match, kind).alias("fingerprint"))


def _hidden(live: Column, kind: str) -> Callable[[Column], Column]:
    """Replaces a match whose fingerprint is among the live ones."""
    return lambda m: F.when(F.array_contains(live, F.coalesce(_fingerprint(m, kind), F.lit(""))), F.lit(f"[{kind}]")).otherwise(m)


def with_candidates(docs: DataFrame) -> DataFrame:
    """Add ``found``, the candidates in ``text``: an array of ``start``, ``place`` (the kind's position in ``PATTERNS``), ``kind``, ``end``, ``fingerprint``, in text order.

    The gaps between matches come from splitting the text at them, so a match
    starts where the gaps and matches before it end.
    """
    text, found = F.coalesce(F.col("text"), F.lit("")), []
    searched = docs.withColumns({f"_{kind}": _matches(text, kind) for kind in PATTERNS})  # columns, so that each search runs once
    for place, kind in enumerate(PATTERNS):
        matches = F.col(f"_{kind}")
        gaps = F.slice(F.split(text, PATTERNS[kind][0], -1), 1, F.size(matches))
        lengths = F.zip_with(gaps, matches, lambda gap, match: F.char_length(gap) + F.char_length(match))
        spans = F.zip_with(_ends(lengths), matches, _span(place, kind))
        found.append(F.when(F.size(matches) > 0, spans).otherwise(F.array().cast(SPANS)))
    every = F.array_sort(F.filter(F.concat(*found), lambda f: f["fingerprint"].isNotNull()))
    return searched.withColumn("found", every).drop(*[f"_{kind}" for kind in PATTERNS])


def scan(docs: DataFrame, owner: str) -> DataFrame:
    """Candidates of each document and what the corpus says of them.

    Returns ``doc_id``, ``found`` and ``copied``, the fingerprints among them
    that at least ``COPIED_OWNERS`` owners have.
    """
    found = stage(with_candidates(docs.select("doc_id", F.col(owner).cast("string").alias("owner"), "text")).drop("text"), "credentials")
    each = (found.where(F.size("found") > 0)
            .select("doc_id", F.coalesce("owner", F.lit("")).alias("owner"), F.explode(F.array_distinct("found.fingerprint")).alias("fingerprint")))
    owned = each.groupBy("fingerprint", "owner").agg(F.count("*").alias("documents"))  # first by owner, so a hot one is one row
    copied = stage(owned.groupBy("fingerprint").agg(F.count("*").alias("owners"), F.sum("documents").alias("documents"))
                   .where(F.col("owners") >= COPIED_OWNERS), "copied-credentials")
    by_document = each.join(small_side(copied), "fingerprint").groupBy("doc_id").agg(F.collect_set("fingerprint").alias("copied"))
    return (found.select("doc_id", "found").join(by_document, "doc_id", "left")
            .withColumn("copied", F.coalesce("copied", F.array().cast("array<string>"))))


def redact(docs: DataFrame, live: str) -> DataFrame:
    """Replace each credential in ``text`` whose fingerprint is in the column ``live`` by its kind in brackets.

    Rows where ``live`` is null keep their text as it is.
    """
    for kind, (pattern, _, _) in PATTERNS.items():
        matches = F.when(F.col(live).isNotNull(), _matches(F.col("text"), kind))
        pieces = F.zip_with(F.split("text", pattern, -1), F.transform("_matches", _hidden(F.col(live), kind)),
                            lambda gap, match: F.concat(gap, F.coalesce(match, F.lit(""))))
        # One column a step: nested in one expression, every text would be searched again for each use of it.
        docs = docs.withColumn("_matches", matches).withColumn("text", F.when(F.size("_matches") > 0, F.array_join(pieces, "")).otherwise(F.col("text")))
    return docs.drop("_matches")
