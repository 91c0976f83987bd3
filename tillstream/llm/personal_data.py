"""Sanitising personal data, including the terms that give it away, with built-in functions only.

Masking an address is not enough if a name that only ever appears beside it stays. The protected entities are the
identifiers found in the corpus. Of `N` distinct texts, let `n(e)` mention an entity, `n(t)` contain a term, and
`n(e, t)` have both, however far apart. The entity holds `log(N / n(e))` of information, of which the term
discloses `log(N n(e, t) / (n(e) n(t)))`, their pointwise mutual information. A term that discloses too large a
share is generalised or removed.

By that formula every rare word of a text gives away a rare entity in it. So the share of a pair that has seldom met
is discounted by the chance that it met by accident, which is estimated from all entities of the kind together.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.documents import join_results, row_key
from tillstream.llm.identifiers import (
    IDENTIFIER_KINDS,
    find_identifiers,
    locate_matches,
    search,
)
from tillstream.operators.frames import let
from tillstream.operators.skew import (
    broadcast_if_small,
    fits_broadcast,
    lookup,
    salted_join,
)
from tillstream.workspace import ScratchSpace

REMOVED, GENERALISED = "removed", "generalised"
SPAN_KINDS = (*(kind.name for kind in IDENTIFIER_KINDS), REMOVED, GENERALISED)

_SPANS_SCHEMA = "array<struct<start: long, end: long, kind: string, replacement: string, resume: long>>"
_IN_TERM = r"[\p{L}\p{M}\p{N}]"
_NOT_IN_TERM = r"[^\p{L}\p{M}\p{N}]"
# A capitalised term that does not just begin a sentence: it follows a word, or another capitalised term follows it.
_NAME_PATTERN = rf"(?=\p{{Lu}})(?:(?<=[{_IN_TERM},;:]\h){_IN_TERM}++|(?<!{_IN_TERM}){_IN_TERM}++(?=\h\p{{Lu}}))"
# The closest that a term comes to an identifier in a text.
_INSIDE, _BESIDE, _APART = range(3)
_TILE_CHARS = 1024
_PASSAGE_CHARS = 4096
_PASSAGE_KEY = ["row", "origin"]


@dataclass(frozen=True)
class DisclosureConfig:
    """Which terms count as revealing an entity.

    The counts of a term and an entity that meet in `min_texts` distinct texts are taken as they are. Rarer pairs are
    judged with others like them, and those within `context_chars` code points apart from the rest. From the share
    `generalise_at` of the entity's information on a term is replaced by its class, and from `remove_at` on removed.
    That happens in the documents that mention the entity, or with `everywhere` in all that have the term.
    """

    generalise_at: float = 0.8
    remove_at: float = 0.95
    min_texts: int = 3
    context_chars: int = 80
    everywhere: bool = False


def find_spans(
    docs: DataFrame, disclosure: DisclosureConfig = DisclosureConfig()
) -> DataFrame:
    """Add `spans`: the identifiers and revealing terms of the whole `text`, in the order of their places.

    Each has `start` and `end` in code points, a `kind` of `SPAN_KINDS`, its `replacement`, and the place at which the
    text is to `resume` after it. Where spans overlap, the later one has an empty replacement. A null or empty text
    has no spans. Terms are runs of letters and digits, compared without case. Copies of a text count once as
    evidence, and each gets its spans. An empty table gives no rows, and the result replaces a column of its name.
    """
    texts = docs.select("doc_id", "text")
    with ScratchSpace(docs.sparkSession) as scratch:
        mentions = scratch.keep(find_identifiers(texts), "mentions")
        masked = mentions.withColumn(
            "replacement", F.format_string("[%s]", F.upper("kind"))
        )
        spans = masked.select("row", "start", "end", "kind", "replacement")
        if not mentions.isEmpty():
            holders = scratch.keep(_build_entity_cohorts(mentions, scratch), "holders")
            revealing = scratch.keep(
                _find_revealing_terms(texts, mentions, holders, disclosure, scratch),
                "revealing",
            )
            if not revealing.isEmpty():
                spans = spans.unionByName(
                    _find_term_spans(
                        texts, spans, holders, revealing, disclosure, scratch
                    )
                )
        by_doc = scratch.result(_sort_and_merge_spans(spans), "spans")
    found = join_results(docs, broadcast_if_small(by_doc, 80 * F.size("spans")))
    return found.withColumn("spans", F.coalesce("spans", F.array().cast(_SPANS_SCHEMA)))


def sanitise(
    docs: DataFrame, disclosure: DisclosureConfig = DisclosureConfig()
) -> DataFrame:
    """`find_spans`, and replace them in `text`. A text without any stays as it is, null included."""
    return find_spans(docs, disclosure).withColumn(
        "text", _replace_spans(lambda span, _: span["replacement"])
    )


def _split_into_tiles() -> Column:
    """The text in tiles of a known length, because taking a substring walks a text from its start."""
    return F.regexp_extract_all("text", F.lit(f"(?s).{{1,{_TILE_CHARS}}}"), 0)


def _substring_from_tiles(tiles: Column, start: Column, end: Column) -> Column:
    first = F.floor(start / _TILE_CHARS)
    size = F.greatest(end - start, F.lit(0))
    nearby = F.slice(
        tiles, (first + 1).cast("int"), (size / _TILE_CHARS + 2).cast("int")
    )
    return F.array_join(nearby, "").substr(
        (start % _TILE_CHARS + 1).cast("int"), size.cast("int")
    )


def _replace_spans(replacement: Callable[[Column, Column], Column]) -> Column:
    """`text` with each of its `spans` replaced by what `replacement` makes of the span and its number."""
    spans = F.col("spans")

    def rewrite(tiles: Column) -> Column:
        def edit(span: Column, number: Column) -> Column:
            following = F.coalesce(
                F.get(spans, number + 1)["start"], F.size(tiles) * _TILE_CHARS
            )
            return F.concat(
                replacement(span, number),
                _substring_from_tiles(tiles, span["resume"], following),
            )

        return F.concat(
            _substring_from_tiles(tiles, F.lit(0), spans[0]["start"]),
            F.array_join(F.transform(spans, edit), ""),
        )

    return F.when(F.size(spans) > 0, let(_split_into_tiles(), rewrite)).otherwise(
        F.col("text")
    )


def _explode_spellings(text: Column) -> Column:
    return F.explode(
        F.array_remove(F.array_distinct(F.split(text, f"{_NOT_IN_TERM}+")), "")
    )


def _explode_terms(text: Column) -> Column:
    return _explode_spellings(F.lower(text)).alias("term")


def _build_entity_cohorts(mentions: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """`(row, kind, cohort, with_entity)`: the entities of each document, and how many distinct texts have them.

    Entities of one kind that stand in just the same texts have the same counts with every term, and go as one
    `cohort`. So a directory does not cost the product of its addresses and its names.
    """
    seen = (
        mentions.select("entity", "kind", "row.text_hash")
        .distinct()
        .groupBy("entity", "kind")
    )
    cohort = F.xxhash64("kind", F.count("*"), F.bit_xor("text_hash")).alias("cohort")
    cohorts = scratch.keep(
        seen.agg(cohort, F.count("*").alias("with_entity")).drop("kind"), "cohorts"
    )
    held = lookup(
        mentions, cohorts, ["entity"], ["row"], payload=F.octet_length("entity")
    )
    return held.select("row", "kind", "cohort", "with_entity").distinct()


def _find_revealing_terms(
    texts: DataFrame,
    mentions: DataFrame,
    holders: DataFrame,
    disclosure: DisclosureConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """`(cohort, term, share)` where the term discloses enough of the cohort's entities to be sanitised."""
    corpus, total = _deduplicate_texts(texts, scratch)
    entities = scratch.keep(
        holders.select("row.text_hash", "kind", "cohort", "with_entity").distinct(),
        "entities",
    )
    terms = scratch.keep(
        _compute_term_proximity(corpus, mentions, disclosure.context_chars, scratch),
        "terms",
    )
    frequencies = scratch.keep(_compute_document_frequencies(corpus), "frequencies")
    counted = scratch.keep(
        salted_join(terms, frequencies, ["term"], ["text_hash"]), "counted"
    )
    pools = scratch.keep(
        _estimate_chance_cooccurrence(counted, entities, frequencies), "pools"
    )
    information = F.log(total / F.col("with_entity"))

    def share(together: str) -> Column:
        return F.try_divide(
            information + F.log(F.col(together) / F.col("with_term")), information
        )

    # No term meets an entity in more texts than the entity has, so this bound loses no result.
    meetings = salted_join(counted, entities, ["text_hash", "kind"], ["term"])
    possible = meetings.filter(share("with_entity") >= disclosure.generalise_at).select(
        "*", _is_singleton_entity()
    )
    pooled = possible.join(
        F.broadcast(pools), ["kind", "is_lone", "place", "is_name", "rarity"]
    )
    pairs = pooled.groupBy("cohort", "with_entity", "term", "with_term").agg(
        F.count("*").alias("together"), F.min("chance").alias("chance")
    )
    # An accident may begin in any text of the entity, and has to happen again for each further meeting.
    again = F.try_divide(
        (F.col("with_entity") - 1.0) * (F.col("with_term") - 1), F.lit(total - 1)
    )
    repeated = F.least(
        F.col("with_entity") * F.pow(again, F.col("together") - 1), F.lit(1.0)
    )
    accident = F.when(
        F.col("together") < disclosure.min_texts, F.col("chance") * repeated
    ).otherwise(0.0)
    shares = pairs.select(
        "cohort", "term", (share("together") * (1 - accident)).alias("share")
    )
    return shares.filter(F.col("share") >= disclosure.generalise_at)


def _is_singleton_entity() -> Column:
    return (F.col("with_entity") == 1).alias("is_lone")


def _compute_term_proximity(
    corpus: DataFrame, mentions: DataFrame, context_chars: int, scratch: ScratchSpace
) -> DataFrame:
    """`(text_hash, kind, term, place)`: all terms of a text, and how close each comes to its identifiers of a kind."""
    by_text = (
        mentions.select("row.text_hash", "kind", "start", "end")
        .distinct()
        .groupBy("text_hash", "kind")
    )
    spans = scratch.keep(
        by_text.agg(F.collect_list(F.struct("start", "end")).alias("spans")), "places"
    )

    def stretches(tiles: Column) -> Column:
        def within(reach: int) -> Column:
            def around(span: Column) -> Column:
                return _substring_from_tiles(
                    tiles,
                    F.greatest(span["start"] - reach, F.lit(0)),
                    span["end"] + reach,
                )

            return F.array_join(F.transform("spans", around), " ")

        return F.array(within(0), within(context_chars), F.col("text"))

    holding = corpus.join(broadcast_if_small(spans, 32 * F.size("spans")), "text_hash")
    placed = holding.select(
        "text_hash",
        "kind",
        F.posexplode(let(_split_into_tiles(), stretches)).alias("place", "text"),
    )
    terms = placed.select(
        "text_hash", "kind", "place", _explode_terms(F.col("text"))
    ).groupBy("text_hash", "kind", "term")
    # The edge of a stretch may cut a term, which leaves one that the whole text does not have.
    closest = terms.agg(
        F.min("place").alias("place"), (F.max("place") == _APART).alias("is_whole")
    )
    return closest.filter("is_whole").drop("is_whole")


def _estimate_chance_cooccurrence(
    counted: DataFrame, entities: DataFrame, frequencies: DataFrame
) -> DataFrame:
    """The `chance` that one meeting is an accident: how many like it independence predicts, over how many there are.

    Meetings are alike if they agree in the entity's `kind` and `is_lone`, and in the term's `place`, `is_name` and
    `rarity`. So there are a few thousand pools at most. A term that the identifier itself spells is no accident.
    """
    setting = ["kind", "is_lone", "place"]
    sort = ["is_name", "rarity"]
    uses = frequencies.groupBy(*sort).agg(F.sum("with_term").alias("uses"))
    rates = uses.crossJoin(F.broadcast(uses.agg(F.sum("uses").alias("all_uses"))))
    lone = entities.select("text_hash", "kind", _is_singleton_entity()).distinct()
    seen = (
        counted.join(broadcast_if_small(lone), ["text_hash", "kind"])
        .groupBy(*setting, *sort)
        .count()
    )
    expected = F.sum("count").over(Window.partitionBy(*setting)) * (
        F.col("uses") / F.col("all_uses")
    )
    chance = F.when(F.col("place") == _INSIDE, 0.0).otherwise(
        F.least(expected / F.col("count"), F.lit(1.0))
    )
    return seen.join(F.broadcast(rates), sort).select(
        *setting, *sort, chance.alias("chance")
    )


def _deduplicate_texts(
    texts: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, int]:
    """Each text once, and their number. Unless very many texts have copies, only those are shuffled."""
    hashed = texts.filter(F.col("text").isNotNull()).select(
        F.xxhash64("text").alias("text_hash"), "text"
    )
    counts = scratch.keep(hashed.groupBy("text_hash").count(), "copies")
    copied = counts.filter(F.col("count") > 1).select("text_hash")
    if not fits_broadcast(copied):
        return hashed.distinct(), counts.count()
    single, several = (
        hashed.join(F.broadcast(copied), "text_hash", how)
        for how in ("left_anti", "left_semi")
    )
    return single.union(several.distinct()), counts.count()


def _compute_document_frequencies(corpus: DataFrame) -> DataFrame:
    """Each `term`, the number of texts `with_term`, its binary magnitude `rarity`, and whether it ever `is_name`."""
    names = F.array_join(F.regexp_extract_all("text", F.lit(_NAME_PATTERN), 0), " ")
    parts = corpus.select(F.posexplode(F.array("text", names)).alias("part", "text"))
    terms = parts.select(
        (F.col("part") == 1).alias("is_name"), _explode_terms(F.col("text"))
    ).groupBy("term")
    counted = terms.agg(
        F.count_if(~F.col("is_name")).alias("with_term"),
        F.bool_or("is_name").alias("is_name"),
    )
    return counted.withColumn("rarity", F.floor(F.log2("with_term")))


def _find_term_spans(
    texts: DataFrame,
    identifiers: DataFrame,
    holders: DataFrame,
    revealing: DataFrame,
    disclosure: DisclosureConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Every occurrence of a revealing term, outside the `identifiers`, in the documents where it is to be sanitised.

    The join leads from a document's terms to their entities. A term reveals few of those, whereas a common entity
    has ever more revealing terms as the corpus grows.
    """

    def blanks(span: Column, number: Column) -> Column:
        start = F.greatest(span["start"], F.get("spans", number - 1)["resume"])
        return F.repeat(F.lit(" "), (span["resume"] - start).cast("int"))

    masks = broadcast_if_small(
        scratch.keep(_sort_and_merge_spans(identifiers), "masks"), 80 * F.size("spans")
    )
    if disclosure.everywhere:
        passages = _split_into_passages(
            join_results(texts, masks), _replace_spans(blanks)
        )
        uses = _join_terms_to_passages(
            passages,
            revealing.groupBy("term").agg(F.max("share").alias("share")),
            F.octet_length("term"),
        )
    else:
        passages = scratch.keep(
            _split_into_passages(
                join_results(texts, masks, "inner"), _replace_spans(blanks)
            ),
            "passages",
        )
        uses = _join_terms_to_passages(
            passages, revealing, F.octet_length("term")
        ).join(holders, ["row", "cohort"], "left_semi")
    kind = F.when(F.max("share") >= disclosure.remove_at, REMOVED).otherwise(
        GENERALISED
    )
    return _find_occurrences(
        passages,
        uses.groupBy(*_PASSAGE_KEY, "spelling").agg(kind.alias("kind")),
        scratch,
    )


def _split_into_passages(texts: DataFrame, text: Column) -> DataFrame:
    """Each document's `text` cut between terms, as `row`, `text` and the `origin` at which it starts.

    A passage is searched for its own terms only, which keeps the work linear in a long text with many of them.
    """
    cut = F.regexp_extract_all(
        text, F.lit(f"(?s).{{1,{_PASSAGE_CHARS}}}{_IN_TERM}*+"), 0
    )

    def with_end(places: Column, passage: Column) -> Column:
        return F.array_append(places, F.element_at(places, -1) + F.length(passage))

    origins = F.slice(
        F.aggregate("text", F.array(F.lit(0)), with_end), 1, F.size("text")
    ).alias("origin")
    return texts.select(row_key(), cut.alias("text")).select(
        "row", F.inline(F.arrays_zip("text", origins))
    )


def _join_terms_to_passages(
    passages: DataFrame, terms: DataFrame, payload: Column
) -> DataFrame:
    """Each row of `terms` beside every passage that has the term, with its `spelling` there."""
    spelled = passages.select(
        *_PASSAGE_KEY, _explode_spellings(F.col("text")).alias("spelling")
    )
    return lookup(
        spelled.withColumn("term", F.lower("spelling")),
        terms,
        ["term"],
        ["row"],
        payload=payload,
    )


def _find_occurrences(
    passages: DataFrame, judged: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """The spans of each `spelling` that `judged` gives a `kind` in a passage."""
    any_spelling = F.array_join(F.sort_array(F.collect_list("spelling")), "|")
    pattern = F.concat(
        F.lit(f"(?<!{_IN_TERM})(?:"), any_spelling, F.lit(f")(?!{_IN_TERM})")
    )
    patterns = scratch.keep(
        judged.groupBy(*_PASSAGE_KEY, "kind").agg(pattern.alias("pattern")), "patterns"
    )
    wanted = passages.join(
        broadcast_if_small(patterns, F.octet_length("pattern")), _PASSAGE_KEY
    )
    searches = F.inline(F.array(search(F.col("kind"), F.col("pattern"))))
    in_passage = locate_matches(
        wanted.select(F.struct(*_PASSAGE_KEY).alias("row"), searches)
    )
    places = {edge: F.col(edge) + F.col("row.origin") for edge in ("start", "end")}
    found = in_passage.withColumns({"row": F.col("row.row"), **places})

    replacement = (
        F.when(F.col("kind") == REMOVED, "")
        .when(F.col("match").rlike(r"^\p{N}+$"), "[NUMBER]")
        .when(F.col("match").rlike(r"^\p{Lu}"), "[NAME]")
        .otherwise("[WORD]")
    )
    return found.select("row", "start", "end", "kind", replacement.alias("replacement"))


def _sort_and_merge_spans(spans: DataFrame) -> DataFrame:
    """Each document's spans as one sorted array, in which a run of overlapping spans is replaced once."""
    earlier = (
        Window.partitionBy("row")
        .orderBy("start", "end", "kind")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    reached = F.max("end").over(earlier)
    replacement = F.when(reached > F.col("start"), "").otherwise(F.col("replacement"))
    edits = spans.withColumns(
        {"replacement": replacement, "resume": F.greatest("end", reached)}
    )
    edit = F.struct("start", "end", "kind", "replacement", "resume")
    return edits.groupBy("row").agg(F.sort_array(F.collect_list(edit)).alias("spans"))
