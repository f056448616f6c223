"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Everything here is DataFrame and SQL expressions; no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.common import written
from cohortlens.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: What always counts. Runs are possessive and start where they can't have started before,
#: so that long runs of one kind of character take linear time.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Numbers in their usual grouping, which may stand right beside other numbers.
GROUPED = {
    "card": r"(?<![0-9])[0-9]{4}(?:[\x20-]?[0-9]{4}){3}(?![0-9])",
    "phone": r"\+[0-9]{1,3}[\x20-]?\(?[0-9]{3}\)?[\x20-]?[0-9]{3}[\x20-]?[0-9]{4}(?![0-9])",
}
#: Known beginnings or ends: card issuers, calling codes, top-level domains; reserved IP ranges.
KNOWN = {
    "email": r"(?i)\.(com|org|net|edu|gov|info|io|eu|de|fr|es|it|uk|us|ca|ch|at|be|nl|pl|br|in|jp|cn|au)\z",
    "ip": r"^(?!(0|127|22[4-9]|2[3-5][0-9])\.)",
    "card": r"^(4|5[1-5]|2[2-7]|3[47]|35|6011|65|62)",
    "phone": r"^\+(1|7|20|27|3[0-9]|4[0-9]|5[1-8]|6[0-6]|8[1-6]|9[0-58]|35[0-9]|42[01]|97[0-7])",
}
CUES = r"(?i)\b(e-?mail|mail|contact|write|tel|phone|call|fax|mobile|card|visa|account|ip|address|host|server)\b[^\w]*\z"
ROUNDS = 20


def _found(pattern: str) -> str:
    """Matches of a pattern, leftmost and non-overlapping, with positions in code points
    (end exclusive) and what stands before and after."""
    p = "r'" + pattern + "'"
    return (
        f"transform(array(named_struct('found', regexp_extract_all(text, {p}, 0), 'rest', split(text, {p}, -1))), z -> aggregate("
        "transform(z.found, (m, i) -> named_struct('m', m, 'g', z.rest[i], 'h', z.rest[i + 1])), "
        "named_struct('at', 0, 'out', cast(array() as array<struct<start:int,stop:int,value:string,before:string,after:string>>)), "
        "(s, x) -> named_struct('at', s.at + length(x.g) + length(x.m), 'out', concat(s.out, array(named_struct("
        "'start', s.at + length(x.g), 'stop', s.at + length(x.g) + length(x.m), 'value', x.m, 'before', right(x.g, 16), 'after', left(x.h, 1))))), "
        "s -> s.out))[0]"
    )


def _holds(kind: str, value: str) -> str:
    """Whether a match of a kind is one: ranges, number of digits, check digit."""
    digits = f"regexp_replace({value}, '[^0-9]', '')"
    return {
        "email": "true",
        "ip": f"{value} rlike r'^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{{1,2}})(?:\\.|\\z)){{4}}\\z'",
        "card": f"length({digits}) between 16 and 19 and luhn_check({digits})",
        "phone": f"length({digits}) between 8 and 15",
    }[kind]


def _labelled(kind: str, matches: str) -> str:
    """Spans with the votes of three labellers (1 for, -1 against, 0 none): the kind's
    checks, the lists of known beginnings and ends, and the words and signs around."""
    return (
        f"transform({matches}, x -> named_struct('kind', '{kind}', 'start', x.start, 'stop', x.stop, 'holds', {_holds(kind, 'x.value')}, "
        f"'votes', array(if({_holds(kind, 'x.value')}, 1, -1), if(x.value rlike r'{KNOWN[kind]}', 1, -1), "
        rf"case when x.before rlike r'{CUES}' then 1 when x.before rlike r'[\w#=/]\z' or x.after rlike r'\w' then -1 else 0 end), "
        rf"'shape', concat_ws('|', '{kind}', length(x.value), x.value rlike r'[\x20()-]', regexp_replace(right(x.before, 1), r'\w', 'w'), regexp_replace(x.after, r'\w', 'w'))))"
    )


def spans(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` (spans that always count) and ``more`` (further candidates that
    overlap none of them) of every text."""
    docs = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = docs.select("doc_id", *[F.expr(_found(p)).alias(f"base_{k}") for k, p in BASE.items()], *[F.expr(_found(p)).alias(f"more_{k}") for k, p in GROUPED.items()])
    base = ", ".join(f"filter({_labelled(k, f'base_{k}')}, x -> x.holds)" for k in KINDS)
    more = ", ".join(_labelled(k, f"more_{k}") for k in GROUPED)
    both = found.select("doc_id", F.expr(f"concat({base})").alias("base"), F.expr(f"concat({more})").alias("more"))
    apart = "filter(more, m -> not exists(base, b -> b.start < m.stop and m.start < b.stop))"
    return both.select("doc_id", "base", F.expr(apart).alias("more"))


def label_spans(found: DataFrame) -> DataFrame:
    """``votes`` and ``p``, the probability that a span with these votes is personal data.

    Expectation-maximisation over the counts of all vote patterns: how reliable each
    labeller is follows from how often it sides with the others. At most 27 rows.
    """
    each = found.select(F.explode(F.concat("base", "more")).alias("s")).groupBy("s.votes").count()
    likely = "aggregate(sequence(0, 2), {start}, (l, j) -> l * case x.votes[j] when 0 then 1D when {side} then m.a[j] else 1 - m.a[j] end)"
    yes, no = likely.format(start="m.prior", side="1"), likely.format(start="(1 - m.prior)", side="-1")
    belief = f"{yes} / ({yes} + {no})"
    agrees = "case x.votes[j] when 1 then x.p when -1 then 1 - x.p else 0D end"
    step = (
        f"transform(array(transform(rows, x -> named_struct('votes', x.votes, 'n', x.n, 'p', {belief}))), e -> named_struct("
        "'prior', aggregate(e, 1D, (t, x) -> t + x.n * x.p) / aggregate(e, 2D, (t, x) -> t + x.n), "
        f"'a', transform(sequence(0, 2), j -> aggregate(e, 8D, (t, x) -> t + x.n * {agrees}) / aggregate(e, 10D, (t, x) -> t + x.n * abs(x.votes[j])))))[0]"
    )
    rows = each.agg(F.collect_list(F.struct("votes", F.col("count").cast("double").alias("n"))).alias("rows"))
    fitted = rows.withColumn("m", F.expr(f"aggregate(sequence(1, {ROUNDS}), named_struct('prior', 0.5D, 'a', array(0.8D, 0.8D, 0.8D)), (m, _) -> {step})"))
    return fitted.select(F.explode(F.expr(f"transform(rows, x -> named_struct('votes', x.votes, 'p', {belief}))")).alias("x")).select("x.*")


def personal_data(documents: DataFrame) -> DataFrame:
    """Spans of personal data in every whole text (``doc_id``, ``text``).

    Returns ``doc_id``, ``base`` and ``added``, arrays of ``kind``, ``start`` and ``stop``
    in code points. ``base`` has the matches of :data:`BASE` that pass their kind's check.
    ``added`` has numbers that such a match misses because it runs on into other numbers:
    three labellers vote on every span, :func:`label_spans` weighs the votes, and a naive
    Bayes classifier trained on these labels decides by votes and shape. Null and empty
    texts have no spans; repeated rows are judged each.
    """
    found = written(spans(documents), "personal-spans")
    labels = label_spans(found)
    clues = F.array(
        F.col("s.shape"), *[F.concat(F.lit(f"vote{j}:"), F.col("s.votes")[j].cast("string")) for j in range(3)]
    )
    marked = found.select(F.explode(F.concat("base", "more")).alias("s")).select("s.votes", F.explode(clues).alias("clue"))
    counts = marked.groupBy("votes", "clue").count().join(F.broadcast(labels), "votes")
    odds = counts.groupBy("clue").agg(F.sum(F.col("count") * F.col("p")).alias("yes"), F.sum(F.col("count") * (1 - F.col("p"))).alias("no"))
    weights = odds.select("clue", F.log((F.col("yes") + 0.5) / (F.col("no") + 0.5)).alias("w"))
    more = found.select("doc_id", F.explode(F.array_distinct("more")).alias("s")).where("s.holds")
    judged = (
        more.select("doc_id", F.struct("s.kind", "s.start", "s.stop").alias("span"), F.explode(clues).alias("clue"))
        .join(weights, "clue")
        .groupBy("doc_id", "span")
        .agg(F.avg("w").alias("w"))
        .where("w >= 0")
        .groupBy(F.col("doc_id").alias("of"))
        .agg(F.collect_list("span").alias("added"))
    )
    slim = "transform({}, x -> named_struct('kind', x.kind, 'start', x.start, 'stop', x.stop))"
    none = F.expr("cast(array() as array<struct<kind:string,start:int,stop:int>>)")
    return found.join(judged, F.col("doc_id").eqNullSafe(F.col("of")), "left").select(
        "doc_id", F.expr(slim.format("base")).alias("base"), F.coalesce("added", none).alias("added")
    )


def _listed(spans: str) -> Column:
    """Spans as kind:start:end, by kind as in :data:`KINDS`, then by start."""
    place = "array_position(array(" + ", ".join(f"'{k}'" for k in KINDS) + "), x.kind)"
    ordered = f"array_sort(transform({spans}, x -> named_struct('k', {place}, 'start', x.start, 'stop', x.stop, 'kind', x.kind)))"
    return F.expr(f"array_join(transform({ordered}, x -> concat_ws(':', x.kind, x.start, x.stop)), ',')")


def personal_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    found = personal_data(read_table(spark, base_dir, "documents"))
    return found.select(
        "doc_id", *[F.expr(f"cast(size(filter(base, x -> x.kind = '{k}')) as bigint)").alias(f"n_{k}") for k in KINDS],
        F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("concat(base, added)").alias("spans"),
    )
