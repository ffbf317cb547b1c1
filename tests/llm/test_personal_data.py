"""All addresses, numbers, names and keys in these tests are synthetic."""

import hashlib
import itertools
import re
from random import Random

import numpy as np
import pandas as pd
import pytest

from queuecast.llm.personal_data.crf import (
    forward_backward,
    count_transitions,
    viterbi_decode,
)
from queuecast.llm.personal_data.examples import (
    LABELLED_SCHEMA,
    generate_synthetic_examples,
)
from queuecast.llm.personal_data.patterns import find_pattern_spans
from queuecast.llm.personal_data.tagging import (
    find_personal_data,
    redact_personal_data,
    train_tagger,
)
from queuecast.llm.queries import personal_data_spans
from tests.helpers import values
from tests.llm.corpus import generate_text, table


def passes_luhn(digits: str) -> bool:
    weighted = "".join(
        str(int(digit) * (1 + position % 2))
        for position, digit in enumerate(reversed(digits))
    )
    return sum(map(int, weighted)) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda *_: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text, _: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda _, digits: 14 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda _, digits: 10 <= len(digits) <= 15),
}


def reference_pii_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(generate_synthetic_examples(spark))


def test_optimised_patterns_match_reference_regexes():
    fragments = [
        *"aé@.-_+ (1",
        "@b.c",
        "0256",
        "1.2.",
        "4111 1111 1111 1111",
        "+4930123",
    ]
    rng, seen_kinds = Random(0), set()
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=12))
        assert find_pattern_spans(text) == reference_pii_spans(text)
        seen_kinds |= {kind for kind, _, _ in find_pattern_spans(text)}
    assert seen_kinds == set(REFERENCE_RULES)


def test_patterns_handle_very_long_words_and_numbers():
    assert (
        find_pattern_spans(
            "a" * 500_000 + " @ " + "9" * 500_000 + ".1.1 " + "9" * 5000 + ".1.1.1"
        )
        == []
    )


def test_batched_inference_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 5, 1, 5, 3])
    scores = rng.normal(size=(lengths.sum(), 3))
    transitions = rng.normal(size=(4, 4))
    best_tags, marginals, expected_counts = [], [], 0
    for emissions in np.split(scores, lengths.cumsum()[:-1]):
        paths = np.array(list(itertools.product(range(3), repeat=len(emissions))))
        transition_counts = np.array(
            [count_transitions(path, np.array([len(emissions)]), 3) for path in paths]
        )
        weights = np.exp(
            emissions[np.arange(len(emissions)), paths].sum(axis=1)
            + (transition_counts * transitions).sum(axis=(1, 2))
        )
        best_tags += list(paths[weights.argmax()])
        marginals += list(np.average(np.eye(3)[paths], axis=0, weights=weights))
        expected_counts += np.average(transition_counts, axis=0, weights=weights)
    assert list(viterbi_decode(scores, lengths, transitions)) == best_tags
    for actual, expected in zip(
        forward_backward(scores, lengths, transitions), (marginals, expected_counts)
    ):
        np.testing.assert_allclose(actual, expected, atol=1e-12)


def test_held_out_precision_and_recall(spark, tagger):
    texts, labelled_spans = zip(
        *generate_synthetic_examples(spark, rows=600, seed=1).collect()
    )
    expected = {
        (text_index, *span)
        for text_index, spans in enumerate(labelled_spans)
        for span in spans
    }
    predicted = {
        (text_index, *span)
        for text_index, spans in enumerate(tagger.spans(texts))
        for span in spans
    }
    assert len(expected & predicted) > 0.95 * max(len(expected), len(predicted))


def test_tagger_detects_pii_missed_by_patterns_and_handles_edge_cases(spark, tagger):
    filler = generate_text("one long line", 20_000)
    clean_text = "In 2019, version 4.0 cost $1,299.00 on Main Street. THE END!!"
    cases = [
        (
            "😀 Write to ann@example.org, or call (555) 010-4477.",
            "😀 Write to [EMAIL], or call [PHONE].",
        ),
        (
            "Dr. Ada Quill lives at 12 Mill Lane, ID 078-05-1120",
            "Dr. [NAME] lives at [ADDRESS], ID [NATIONAL_ID]",
        ),
        (
            'token = "9f2c4e1ab7d05e63c8a1f4b29d7e0c55"\n10.0.0.1',
            'token = "[SECRET]"\n[IP]',
        ),
        ("see root@10.0.0.1 now", "see [EMAIL] now"),
        (f"{filler} 4111-1111-1111-1111", f"{filler} [CARD]"),
        *((text, text) for text in (clean_text, clean_text, None, "", " \n")),
    ]
    docs_df = table(
        spark,
        [(None, *case) for case in cases],
        "doc_id long, text string, expected string",
        "spans",
    )
    redacted, expected = zip(
        *values(redact_personal_data(docs_df, tagger), "text", "expected")
    )
    assert redacted == expected and len(redacted) == len(cases)
    spans = dict(values(find_personal_data(docs_df, tagger), "text", "spans"))
    assert spans[cases[0][0]] == [("email", 11, 26, True), ("phone", 36, 50, False)]
    assert spans[cases[3][0]] == [("email", 4, 17, True), ("ip", 9, 17, True)]
    assert spans[None] == spans[""] == spans[clean_text] == []


def test_untrained_tagger_falls_back_to_patterns_and_handles_empty_input(spark):
    for rows in (
        [],
        [
            (None, None),
            ("no spans", None),
            ("", [None, {"kind": None, "start": 0, "end": 1}]),
        ],
    ):
        untrained_tagger = train_tagger(table(spark, rows, LABELLED_SCHEMA))
        assert untrained_tagger.spans(["call 555-010-4477", ""]) == [[], []]
    assert values(
        redact_personal_data(table(spark, [(1, "a@b.c")]), untrained_tagger), "text"
    ) == ["[EMAIL]"]
    assert find_personal_data(table(spark, []), untrained_tagger).collect() == []


def test_sample_report_includes_all_pattern_matches_and_does_not_flag_plain_prose(
    spark, sample_dir
):
    report = personal_data_spans(spark, sample_dir).toPandas()
    for row in report.merge(
        pd.read_parquet(f"{sample_dir}/documents.parquet"), how="right"
    ).itertuples():
        matches = [
            "{}:{}:{}".format(*span)
            for span in sorted(reference_pii_spans(row.text), key=lambda span: span[1])
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(matches).encode()).hexdigest()
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(matches)
        assert set(matches) <= set(row.spans.split(","))
        assert re.search("[0-9]", row.text) or not row.spans
