"""Tests for PII detection and masking. All names, addresses and numbers are synthetic."""

import hashlib
import random
import re

import pytest

from tests.llm.corpora import EDGE_CASE_DOCUMENTS, to_multiset, documents, generate_text
from tillstream.llm import personal_data, queries
from tillstream.llm.personal_data import DisclosureConfig


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def passes_luhn(text):
    return (
        sum(
            sum(divmod(digit * (1 + pos % 2), 10))
            for pos, digit in enumerate(extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 16 <= len(extract_digits(match)) <= 19 and passes_luhn(match),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text):
    return {
        kind: [
            f"{kind}:{match.start()}:{match.end()}"
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
    }


def make_cooccurrence_docs():
    """Build documents where `Quillon` always co-occurs with one email, `Marrow` usually does, and `write` is common."""
    rng = random.Random(11)
    texts = [
        f"{generate_text(rng, 30)} write {generate_text(rng, 30)}" for _ in range(300)
    ]
    texts[:4] = [
        f"Letter {i}: write to Quillon Marrow at qm@example.org, said QUILLON."
        for i in range(4)
    ]
    texts[4:8] = ["Marrow grows here.", *["A Letter to be said at noon"] * 3]
    texts[8:40] = [f"Letter {i} to be said at noon" for i in range(32)]
    texts[40:46] = ["Ask Tansy at once: tansy@example.org"] * 6
    return list(enumerate(texts))


def test_identifier_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(12)
    fragments = [
        "a",
        "é😀",
        "@",
        ".",
        "_",
        "-",
        "+",
        " ",
        "\n",
        "(",
        "1",
        "25",
        "007",
        "300",
        ".9",
    ]
    fragments += [
        "b@c.de",
        "10.0.0.1",
        "4111 1111 1111 1111",
        "4111-1111-1111-1112",
        "+1 (555) 010-0199",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1500)]
    rows = [
        *enumerate(texts),
        *EDGE_CASE_DOCUMENTS,
        *[(-8, "a@b.c_d@e.f 0001.2.3.4")] * 2,
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = []
    for doc_id, text in rows:
        span_groups = reference_spans(text).values()
        joined_spans = ",".join(span for group in span_groups for span in group)
        expected.append(
            (
                doc_id,
                *map(len, span_groups),
                hashlib.sha256(joined_spans.encode()).hexdigest(),
                joined_spans,
            )
        )
    actual = queries.personal_data_spans(spark, str(tmp_path)).collect()
    assert to_multiset(
        (*row[:-1], re.sub(",?(removed|generalised).*", "", row.spans))
        for row in actual
    ) == to_multiset(expected)


def test_removes_or_generalises_terms_by_disclosure_risk(spark):
    rows = make_cooccurrence_docs()
    actual = dict(
        personal_data.sanitise(documents(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    # The email appears in 4 of 293 distinct texts and Marrow in 5: 1 + log(4 / 5) / log(293 / 4) = 0.948.
    expected_changes = {
        i: f"Letter {i}: write to  [NAME] at [EMAIL], said ." for i in range(4)
    }
    # The six duplicates count as one text whose email contains Tansy. Ask is unique to it, so is treated as a first name.
    expected_changes |= dict.fromkeys(range(40, 46), "[NAME]  at once: [EMAIL]")
    assert actual == dict(rows) | expected_changes


def test_sanitises_terms_corpus_wide_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr("tillstream.operators.skew.BROADCAST_BYTES", 0)
    monkeypatch.setattr("tillstream.operators.skew.ROWS_PER_SALT", 2)
    sanitised_df = personal_data.sanitise(
        documents(spark, make_cooccurrence_docs()), DisclosureConfig(everywhere=True)
    )
    assert to_multiset(sanitised_df.where("doc_id in (3, 4)"), "text") == to_multiset(
        [("Letter 3: write to  [NAME] at [EMAIL], said .",), ("[NAME] grows here.",)]
    )


def test_frequent_entity_does_not_cause_join_fan_out(spark, monkeypatch):
    row_counts = []
    original_lookup = personal_data.lookup

    def lookup_and_count(*args, **kwargs):
        joined_df = original_lookup(*args, **kwargs)
        row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(personal_data, "lookup", lookup_and_count)
    pii_rows = [(i, f"{i} Clerk{i // 3} desk@example.org") for i in range(300)]
    clean_rows = [(i, f"note {i}") for i in range(300, 900)]
    sanitised_df = personal_data.sanitise(documents(spark, [*pii_rows, *clean_rows]))
    assert to_multiset(sanitised_df, "doc_id", "text") == to_multiset(
        [*((i, f"{i}  [EMAIL]") for i, _ in pii_rows), *clean_rows]
    )
    assert max(row_counts) <= len(pii_rows)


def test_detects_names_regardless_of_distance_from_identifier(spark):
    filler = "and so on " * 30
    pii_texts = [f"Quillon {filler}{i} quillon@example.org" for i in range(3)]
    pii_texts += [f"Marrow 12 and 4111 1111 1111 1111 {filler}{i}" for i in range(3)]
    pii_texts += [
        f"{i} {filler}Sorrel {filler * (i >= 3)}203.0.113.77" for i in range(20)
    ]
    clean_texts = [f"0 1 2 12 {filler}{i}" for i in range(200)]
    sanitised_df = personal_data.sanitise(
        documents(spark, enumerate([*pii_texts, *clean_texts]))
    )
    masked_texts = [f" {filler}{i} [EMAIL]" for i in range(3)]
    masked_texts += [f" 12 and [CARD] {filler}{i}" for i in range(3)]
    masked_texts += [f"{i} {filler} {filler * (i >= 3)}[IP]" for i in range(20)]
    assert to_multiset(sanitised_df, "doc_id", "text") == to_multiset(
        enumerate([*masked_texts, *clean_texts])
    )


def test_sanitises_rare_names_but_preserves_other_rare_words(spark):
    rng = random.Random(13)
    bodies = [f"{generate_text(rng, 60).lower()} please ask" for _ in range(300)]
    suffixes = {
        0: (" Tansy Burdock: tb@example.org", "  : [EMAIL]"),
        1: (" Sorrel: +1 555 010 0199", " : [PHONE]"),
        2: (" yarrow: 203.0.113.77", " : [IP]"),
        3: (" yarrow: 203.0.113.77", " : [IP]"),
        4: (" Marrow", " Marrow"),
    }
    rows, expected = (
        [
            (i, body + suffixes.get(i, ("", ""))[variant])
            for i, body in enumerate(bodies)
        ]
        for variant in (0, 1)
    )
    assert to_multiset(
        personal_data.sanitise(documents(spark, rows)), "doc_id", "text"
    ) == to_multiset(expected)


def test_detects_term_with_longer_lowercase_form(spark):
    pii_rows = [(i, f"{i} İlkay ik@example.org") for i in range(3)]
    clean_rows = [(i, f"note {i}") for i in range(3, 30)]
    sanitised_df = personal_data.sanitise(documents(spark, [*pii_rows, *clean_rows]))
    assert to_multiset(sanitised_df.where("doc_id < 3"), "text") == to_multiset(
        (f"{i}  [EMAIL]",) for i in range(3)
    )


def test_removes_all_names_from_long_contact_list(spark):
    entry_ids = range(5000)
    contact_list = " ".join(
        f"😀 Näme{entry_id} u{entry_id}@example.org" for entry_id in entry_ids
    )
    clean_rows = [(i, f"note {i}") for i in range(3, 30)]
    sanitised_df = personal_data.sanitise(
        documents(spark, [*((i, f"{i} {contact_list}") for i in range(3)), *clean_rows])
    )
    masked_text = " ".join("😀  [EMAIL]" for _ in entry_ids)
    assert to_multiset(sanitised_df, "doc_id", "text") == to_multiset(
        [*((i, f"{i} {masked_text}") for i in range(3)), *clean_rows]
    )


@pytest.fixture(scope="module")
def hard_texts():
    return {
        "+1 10.20.30.40.50 end": "[PHONE] end",
        "4111111111111111@example.org!": "[CARD]!",
        "a" * 300_000 + " @": None,
        "1" * 300_000 + ".1.": None,
        "+" + "1 " * 150_000: None,
        "x@y" + ".z" * 150_000: "[EMAIL]",
        "é😀 x@y.z\n" * 30_000: "é😀 [EMAIL]\n" * 30_000,
    }


def test_handles_overlapping_spans_and_long_inputs_without_python_udfs(
    spark, hard_texts
):
    sanitised_df = personal_data.sanitise(
        documents(spark, [*enumerate(hard_texts), *EDGE_CASE_DOCUMENTS])
    )
    expected = [
        (i, masked_text or text)
        for i, (text, masked_text) in enumerate(hard_texts.items())
    ]
    assert to_multiset(sanitised_df, "doc_id", "text") == to_multiset(
        [*expected, *EDGE_CASE_DOCUMENTS]
    )
    assert not re.search(
        "Python|Pandas|Arrow",
        sanitised_df._jdf.queryExecution().executedPlan().toString(),
    )
