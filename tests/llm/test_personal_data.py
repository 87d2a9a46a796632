"""Tests for PII detection by format and by context. All addresses and numbers are synthetic."""

import random
import re
from hashlib import sha256

from stocktide.llm.personal_data import find_personal_data, mask_spans
from stocktide.llm.queries import personal_data_spans, read_documents
from tests.llm.support import documents, with_conflicting_columns
from tests.support import assert_rows_equal, frame, collect_in_order

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid_match(kind, matched_text):
    digits = re.findall("[0-9]", matched_text)
    if kind == "ip":
        return max(map(int, matched_text.split("."))) <= 255
    if kind == "card":
        luhn_digits = "".join(
            str(int(digit) * (1 + index % 2))
            for index, digit in enumerate(reversed(digits))
        )
        return 12 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def reference_pii_report(doc_id, text):
    search_text = text if text and re.search("[0-9@]", text) else ""
    spans = [
        (kind, *m.span())
        for kind in PII_PATTERNS
        for m in re.finditer(PII_PATTERNS[kind], search_text)
        if is_valid_match(kind, m[0])
    ]
    serialized_spans = ",".join(
        ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
    )
    return (
        doc_id,
        *(sum(span[0] == kind for span in spans) for kind in PII_PATTERNS),
        sha256(serialized_spans.encode()).hexdigest(),
    )


def assert_matches_reference_search(spark, data_dir):
    report = personal_data_spans(spark, data_dir).toArrow()
    docs = collect_in_order(read_documents(spark, data_dir), "doc_id", "text")
    assert_rows_equal(
        collect_in_order(report, *report.column_names[:6]),
        (reference_pii_report(*doc) for doc in docs),
    )
    return report.to_pylist()


def test_regex_spans_match_reference_and_spurious_contexts_are_not_learned(
    spark, corpus_dir
):
    text_by_id = dict(
        collect_in_order(read_documents(spark, corpus_dir), "doc_id", "text")
    )
    for row in assert_matches_reference_search(spark, corpus_dir):
        assert (sha256(row["spans"].encode()).hexdigest() == row["base_sha256"]) == (
            row["n_learned"] == 0
        )
        # In this corpus, the only learned spans should be valid identifiers that merged with adjacent ones.
        for kind, start, end in (
            span.split(":") for span in row["spans"].split(",") if row["n_learned"]
        ):
            matched_text = text_by_id[row["doc_id"]][int(start) : int(end)]
            assert re.fullmatch(PII_PATTERNS[kind], matched_text) and is_valid_match(
                kind, matched_text
            )


def test_adjacent_overlapping_and_invalid_matches(spark, write_corpus):
    rng = random.Random(1)
    fragments = [
        *"a._@+- ()é🙂0",
        "a@b.c",
        "1.2.3.4",
        "256",
        "0255",
        "4111 1111 1111 1111",
        "+1 555 010 0199",
        "000000",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3000)]
    report = assert_matches_reference_search(spark, write_corpus(enumerate(texts)))
    assert all(sum(row[f"n_{kind}"] for row in report) > 100 for kind in PII_PATTERNS)


def test_long_repetitive_inputs_take_linear_time(spark):
    texts = [
        "a" * 10**6 + " @ x@y.example",
        "7" * 10**6,
        "1 " * 200_000,
        "0" * 9000 + ".1.1.1",
        "+1" + "(" * 10**6,
    ]
    pii_rows = find_personal_data(
        documents(spark, enumerate(texts)), carry=["doc_id"]
    ).collect()
    assert sorted(
        (row.doc_id, span.kind) for row in pii_rows for span in row.spans
    ) == [(0, "email"), (3, "ip")]


def test_patterns_and_identifiers_bootstrap_each_other(spark):
    seeds = [f"Call me on +1 555 010 {1000 + n}" for n in range(200)]
    local_number_texts = [f"Call me on 555-{100 + n:04}" for n in range(30)]
    second_pattern_texts = [f"Desk line 555-{100 + n:04}" for n in range(30)]
    probe_texts = [
        "Desk line 555-0777",
        "Ünd 555-0101!",
        "Order number 555-0888",
        "Call me on Monday",
    ]
    docs_df = with_conflicting_columns(
        documents(
            spark,
            enumerate(
                [*probe_texts, *local_number_texts, *second_pattern_texts, *seeds]
            ),
        )
    )

    def mask_first_docs(rounds):
        pii_df = (
            find_personal_data(docs_df, rounds=rounds)
            .where("doc_id < 5")
            .orderBy("doc_id")
        )
        assert set(pii_df.columns) == set(docs_df.columns)
        return [
            text for (text,) in pii_df.select(mask_spans("text", "spans")).collect()
        ]

    common_expected = ["Ünd <phone>!", *probe_texts[2:], "Call me on <phone>"]
    assert mask_first_docs(rounds=1) == ["Desk line 555-0777", *common_expected]
    assert mask_first_docs(rounds=3) == ["Desk line <phone>", *common_expected]


def mask_texts(spark, texts, **kwargs):
    pii_df = find_personal_data(documents(spark, enumerate(texts)), **kwargs)
    return [
        text
        for (text,) in collect_in_order(
            pii_df.orderBy("doc_id").select(mask_spans("text", "spans"))
        )
    ]


def test_adjacent_identifiers_are_recovered_by_format(spark):
    numbers = [str(4 * 10**15 + n) for n in range(300)]
    first_card, second_card, *seed_cards = (
        number for number in numbers if is_valid_match("card", number)
    )
    invalid_card = next(
        number for number in numbers if not is_valid_match("card", number)
    )
    texts = [
        f"{first_card} {second_card}",
        "+1 (555) 010-0777 192.168.100.200",
        f"{invalid_card} {invalid_card}",
        "1.2.3.999",
    ]
    seeds = [
        *seed_cards,
        *(f"+1 (555) 010-{1000 + n}, 1.2.3.{100 + n}" for n in range(20)),
    ]
    assert mask_texts(spark, [*texts, *seeds])[:4] == [
        "<card> <card>",
        "<phone> <ip>",
        *texts[2:],
    ]


def test_pii_type_without_regex_is_learned_from_examples(spark):
    example_rows = [
        {"identifier": f"px{7000 + n}", "kind": "patient"} for n in range(12)
    ]
    examples_df = frame(
        spark,
        [*example_rows, {"kind": "patient"}, {"identifier": "PX-9999"}],
        "identifier string, kind string",
    )
    texts = [
        "Chart of PX-1234",
        "See PX-7000",
        "Part no PX-9999",
        *(f"Chart of PX-{7000 + n}" for n in range(12)),
    ]
    assert mask_texts(spark, texts, examples=examples_df)[:3] == [
        "Chart of <patient>",
        "See <patient>",
        texts[2],
    ]


def test_pattern_is_not_learned_from_duplicates_of_one_seed(spark):
    texts = ["Write to ann@mail.example"] * 50 + [
        "Write to bob (at) mail (dot) example"
    ]
    pii_df = find_personal_data(documents(spark, enumerate(texts)))
    assert pii_df.where("doc_id = 50").first().spans == []


def test_obfuscated_email_is_learned(spark):
    texts = [
        "Write to bob (at) mail (dot) example now",
        *(f"Write to u{n}@mail.example now" for n in range(12)),
    ]
    (span,) = (
        find_personal_data(documents(spark, enumerate(texts)))
        .where("doc_id = 0")
        .first()
        .spans
    )
    assert (span.kind, span.start, span.end, span.learned) == ("email", 9, 36, True)
