"""Replace PII with synthetic values of the same type, using only built-in DataFrame functions.

Every mention of an entity maps to the same surrogate across the corpus, and distinct entities map
to distinct surrogates, so references to the same person or identifier stay consistent.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    when,
    zeroifnull,
    zip_with,
)

from cellpulse.llm import pii_patterns as patterns
from cellpulse.llm import surrogates
from cellpulse.sources.scratch import ScratchScope, materialize

_ENTITY_KEYS = ["kind", "entity"]


def pseudonymize(
    docs: DataFrame,
    secret: bytes,
    *,
    text_column: str = "text",
    count_column: str | None = None,
) -> DataFrame:
    """Replace PII in `docs` with surrogates, optionally counting replacements in `count_column`.

    Identifiers matching `pii_patterns.FORMATS` keep their format, checksum, script and grouping.
    Person names are detected by a title or a known given name. Each name part keeps its script and
    gender, and is also replaced where it appears alone in the same document. The output is
    deterministic for a given `secret` and corpus. Only documents containing PII are shuffled.

    Null, empty and PII-free texts are returned unchanged, and long texts are never truncated. No
    id column is required, and duplicate rows are preserved. All other columns pass through
    unchanged, regardless of their names and values. Empty input produces empty output.
    """
    has_pii = coalesce(docs[text_column].rlike(patterns.ANY_PII), lit(False))
    clean_docs = docs.filter(~has_pii)
    with ScratchScope(docs.sparkSession) as scope:
        pii_docs = docs.filter(has_pii).select(struct("*").alias("row"))
        pii_docs = materialize(
            pii_docs.withColumn("row_id", monotonically_increasing_id()), "personal"
        )
        pii_docs = pii_docs.withColumn("text", pii_docs.row[text_column])
        mentions = materialize(_extract_mentions(pii_docs), "mentions")
        entities = mentions.filter(col("kind").isNotNull()).select(_ENTITY_KEYS)
        surrogate_map = assign_surrogates(entities, secret)
        rewritten = _rewrite(
            pii_docs, mentions.join(surrogate_map, _ENTITY_KEYS, "left")
        )
        row = rewritten.row.withField(f"`{text_column}`", rewritten.text)
        if count_column:
            clean_docs = clean_docs.withColumn(count_column, lit(0).cast("long"))
            row = row.withField(f"`{count_column}`", rewritten.n_replaced)
        rewritten = scope.keep(rewritten.select(row.alias("row")), "pseudonymized")
    return clean_docs.union(rewritten.select("row.*"))


def assign_surrogates(entities: DataFrame, secret: bytes) -> DataFrame:
    """Assign a unique `surrogate` to each distinct (kind, entity).

    Surrogates never collide with real entities in the corpus, except that a given name may match
    another person's. Each iteration doubles the number of candidates per unassigned entity. When
    entities compete for an available candidate, the earliest attempt wins, then the lowest entity.
    """
    pending = materialize(entities.distinct(), "entities")
    identifying_entities = pending.filter(~col("kind").isin(list(patterns.TITLES)))
    reserved = identifying_entities.select(col("entity").alias("surrogate"))
    assigned = None
    candidate_expr = surrogates.candidate(secret, *map(col, [*_ENTITY_KEYS, "attempt"]))
    for iteration in count():
        attempts = sequence(lit(2**iteration - 1), lit(2 ** (iteration + 1) - 2))
        candidates = pending.withColumn("attempt", explode(attempts))
        candidates = materialize(
            candidates.withColumn("surrogate", candidate_expr), "claims"
        )
        available = candidates.filter(candidates.surrogate != candidates.entity).join(
            reserved, "surrogate", "left_anti"
        )
        winners = available.groupBy("surrogate").agg(
            F.min(struct("attempt", *_ENTITY_KEYS)).alias("claim")
        )
        newly_assigned = winners.select("surrogate", "claim.*").groupBy(_ENTITY_KEYS)
        newly_assigned = newly_assigned.agg(
            min_by("surrogate", "attempt").alias("surrogate")
        )
        newly_assigned = materialize(newly_assigned, "settled")

        assigned = (
            newly_assigned if assigned is None else assigned.union(newly_assigned)
        )
        reserved = reserved.union(newly_assigned.select("surrogate"))
        pending = materialize(
            pending.join(newly_assigned, _ENTITY_KEYS, "left_anti"), "entities"
        )
        if pending.isEmpty():
            return assigned


def _mention_pattern(text: Column) -> Column:
    """Return the mention regex, which also matches capitalized words if the text names a person."""
    has_person = text.rlike(patterns.PERSON)
    return when(has_person, patterns.IDENTIFIERS_AND_NAMES).otherwise(
        patterns.IDENTIFIERS
    )


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Split each `_mention_pattern` match into `lead` and `value`. `kind` is null for non-PII."""
    matches = regexp_extract_all("text", _mention_pattern(docs.text), 0)
    mentions = docs.select("row_id", posexplode(matches).alias("place", "match"))
    format_cases = (
        when(
            mentions.match.rlike(rf"\A{fmt.lead}{fmt.value}\z"),
            struct(
                lit(kind.removeprefix("world_")).alias("kind"),
                regexp_extract("match", rf"\A({fmt.lead}){fmt.value}\z", 1).alias(
                    "lead"
                ),
            ),
        )
        for kind, fmt in patterns.FORMATS.items()
    )
    mentions = mentions.withColumn("reading", coalesce(*format_cases))
    mentions = mentions.join(_extract_name_parts(docs), ["row_id", "match"], "left")
    kind = coalesce("reading.kind", "name_kind")
    prefix = coalesce("reading.lead", lit(""))
    value = substr(col("match"), length(prefix) + 1)
    entity = surrogates.canonicalize(kind, value)
    columns = {"kind": kind, "lead": prefix, "value": value, "entity": entity}
    return mentions.withColumns(columns).select("row_id", "place", *columns)


def _extract_name_parts(docs: DataFrame) -> DataFrame:
    """Return (row_id, match, name_kind) for each word of the person names in each document."""
    people = regexp_extract_all("text", lit(patterns.PERSON), 0)
    people = docs.select("row_id", explode(array_distinct(people)).alias("person"))
    words = split(regexp_replace("person", rf"\A{patterns.TITLE} ", ""), " ")
    name_parts = people.select("row_id", "person", explode(words).alias("match"))

    given_name_cases = (
        when(
            name_parts.match.rlike(rf"\A{patterns.build_alternation(names)}\z"), gender
        )
        for (_, gender), names in patterns.GIVEN_NAMES.items()
    )
    surname_case = when(
        substring_index("person", " ", -1) == name_parts.match, "surname"
    )
    title_cases = (
        when(
            name_parts.person.rlike(rf"\A{patterns.build_alternation(titles)}\.? "),
            gender,
        )
        for gender, titles in patterns.TITLES.items()
    )
    kind = coalesce(*given_name_cases, surname_case, *title_cases, lit("unisex"))
    return name_parts.groupBy("row_id", "match").agg(F.min(kind).alias("name_kind"))


def _rewrite(docs: DataFrame, mentions: DataFrame) -> DataFrame:
    """Replace the `mentions` that have a surrogate and return (row, text, n_replaced)."""
    replacement = surrogates.apply_mention_format(
        mentions.kind, mentions.value, mentions.surrogate
    )
    replacement = when(mentions.surrogate.isNull(), mentions.value).otherwise(
        replacement
    )
    edit = struct("place", concat("lead", replacement).alias("text"))
    edits = mentions.groupBy("row_id").agg(
        sort_array(collect_list(edit)).text.alias("edits"),
        F.count("surrogate").alias("count"),
    )
    unmatched_segments = split("text", _mention_pattern(docs.text))
    parts = zip_with(
        unmatched_segments, "edits", lambda segment, edit: concat_ws("", segment, edit)
    )
    return docs.join(edits, "row_id", "left").select(
        "row",
        coalesce(array_join(parts, ""), "text").alias("text"),
        zeroifnull("count").alias("n_replaced"),
    )
