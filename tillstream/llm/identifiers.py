"""Finding e-mail addresses, IP addresses, card numbers and phone numbers with their places, in built-in functions."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.documents import row_key

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


@dataclass(frozen=True)
class IdentifierKind:
    """A kind of identifier: what it looks like, which matches count, and the spelling under which two are the same.

    Every match that counts contains `hint`, which is much quicker to look for than `pattern`.
    """

    name: str
    pattern: str
    hint: str
    is_valid: Callable[[Column], Column]
    canonical: Callable[[Column], Column]


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_card(match: Column) -> Column:
    def luhn_term(digit: Column, place: Column) -> Column:
        weighted = digit.cast("int") * (place % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(
        F.reverse(F.regexp_extract_all(match, F.lit("[0-9]"), 0)), luhn_term
    )
    return F.when(
        F.length(_extract_digits(match)).between(16, 19),
        F.aggregate(terms, F.lit(0), lambda a, b: a + b) % 10 == 0,
    )


# The look-behinds and possessive quantifiers change no match. They keep Java's matcher from rescanning a long run
# of letters or digits from each of its characters, and from overflowing its stack on one.
IDENTIFIER_KINDS = (
    IdentifierKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        is_valid=lambda match: F.lit(True),
        canonical=F.lower,
    ),
    IdentifierKind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        hint=r"\.[0-9]++\.",
        is_valid=lambda match: F.forall(
            F.split(match, r"\."), lambda part: part.rlike(f"^{_OCTET}$")
        ),
        canonical=lambda match: match,
    ),
    IdentifierKind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        hint=r"[0-9][\x200-9-]{15}",
        is_valid=_is_card,
        canonical=_extract_digits,
    ),
    IdentifierKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        hint=r"\+[0-9]",
        is_valid=lambda match: F.length(_extract_digits(match)).between(8, 15),
        canonical=_extract_digits,
    ),
)


def find_identifiers(docs: DataFrame) -> DataFrame:
    """One row per identifier, with the columns of `locate` and `entity`, which is the same for all its spellings.

    The matches of each kind are the leftmost that do not overlap. One that fails its check is dropped, and no
    shorter match is tried in its place. Different kinds may overlap.
    """
    searches = [
        F.when(
            F.col("text").rlike(kind.hint),
            search(F.lit(kind.name), F.lit(kind.pattern)),
        )
        for kind in IDENTIFIER_KINDS
    ]
    found = locate_matches(
        docs.select(row_key(), F.inline(F.array_compact(F.array(*searches))))
    )

    def by_kind(rule: Callable[[IdentifierKind], Column]) -> Column:
        return F.coalesce(
            *[
                F.when(F.col("kind") == kind.name, rule(kind))
                for kind in IDENTIFIER_KINDS
            ]
        )

    valid = found.filter(by_kind(lambda kind: kind.is_valid(F.col("match"))))
    return valid.withColumn(
        "entity",
        F.concat_ws(":", "kind", by_kind(lambda kind: kind.canonical(F.col("match")))),
    )


def search(kind: Column, pattern: Column) -> Column:
    """A struct of `kind`, the `matches` of `pattern` in the column `text`, and the `gaps` around them."""
    matches = F.regexp_extract_all("text", pattern, 0)
    gaps = F.split("text", pattern)
    return F.struct(kind.alias("kind"), matches.alias("matches"), gaps.alias("gaps"))


def locate_matches(searches: DataFrame) -> DataFrame:
    """From `row` and the fields of `search`, each `match` with its `start` and `end`.

    Places are in code points with the end excluded. They are running sums of the lengths of gaps and matches, so
    the work stays linear in a text with very many matches.
    """
    steps = F.arrays_zip("matches", F.slice("gaps", 1, F.size("matches")).alias("gap"))
    each = searches.select(
        "row", "kind", F.posexplode(steps).alias("number", "step")
    ).select(
        "row",
        "kind",
        "number",
        F.col("step.matches").alias("match"),
        F.length("step.gap").alias("skipped"),
    )
    end = F.sum(F.col("skipped") + F.length("match")).over(
        Window.partitionBy("row", "kind").orderBy("number")
    )
    return (
        each.distinct()
        .withColumns({"start": end - F.length("match"), "end": end})
        .drop("number", "skipped")
    )
