"""PII sanitization tests. All addresses, numbers and names are synthetic."""

import hashlib
import math
import random
import re
import time
from collections import Counter, defaultdict

import pytest
import regex
import xxhash

from tests.llm.texts import apply_random_edits, generate_text
from tests.support import records, read_parquet_rows
from wardflow.llm import disclosure, queries
from wardflow.llm.disclosure import DisclosurePolicy
from wardflow.llm.sanitization import sanitize
from wardflow.operators import joins

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    luhn_sum = sum(
        sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def identifiers(text):
    spans = [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def tokenize_with_spans(text):
    """Yield each lowercased word, its span, and whether it is capitalized mid-sentence."""
    for word in regex.finditer(r"[\p{L}\p{M}\p{N}]+", text):
        preceding_chars = text[max(word.start() - 2, 0) : word.start()]
        is_mid_sentence = regex.fullmatch(r"[\p{L}\p{M}\p{N},;:] ", preceding_chars)
        yield word[0].lower(), word.span(), bool(
            is_mid_sentence and word[0][0].isupper()
        )


def are_near_duplicates(vocabularies):
    def build_sketch(words):
        hashes = (xxhash.xxh64_digest(word.encode(), 42) for word in words)
        return {
            h % 64 for h in sorted(int.from_bytes(h, signed=True) for h in hashes)[:16]
        }

    sketches = list(map(build_sketch, vocabularies))
    return len(set.intersection(*sketches)) >= 0.65 * len(set.union(*sketches))


def reference_spans(texts):
    """Yield each text's PII spans under the default policy by checking every entity-word pair."""
    text_counts = Counter(texts)
    vocabulary = {
        text: {word for word, _, _ in tokenize_with_spans(text)} for text in text_counts
    }
    names = {
        text: {word for word, _, is_name in tokenize_with_spans(text) if is_name}
        for text in text_counts
    }
    doc_freq = Counter(word for text in texts for word in vocabulary[text])
    texts_by_entity = defaultdict(set)
    surface_forms = defaultdict(set)
    disclosing_terms = defaultdict(set)
    for text in text_counts:
        for kind, start, end in identifiers(text):
            value = text[start:end].lower()
            entity = kind, (
                re.sub(r"\D", "", value) if kind in ("card", "phone") else value
            )
            texts_by_entity[entity].add(text)
            surface_forms[entity].add(value)
    for entity, entity_texts in texts_by_entity.items():
        value = min(surface_forms[entity])
        entity_tokens = re.findall("[a-z0-9]+", value) + re.findall(
            "[a-z]+|[0-9]+", value
        )
        self_information = math.log(
            len(texts) / sum(text_counts[text] for text in entity_texts)
        )
        for word in set().union(*(vocabulary[text] for text in entity_texts)):
            matching_texts = [text for text in entity_texts if word in vocabulary[text]]
            log_cond_prob = math.log(
                sum(text_counts[text] for text in matching_texts) / doc_freq[word]
            )
            if (
                not self_information
                or (self_information + log_cond_prob) / self_information < 0.8
            ):
                continue
            is_entity_part = word in entity_tokens or (
                3 <= len(word) <= 32 and word in value
            )
            is_name = any(word in names[text] for text in matching_texts)
            is_recurring = len(matching_texts) > 1 and not are_near_duplicates(
                map(vocabulary.get, matching_texts)
            )
            if is_entity_part or is_name or is_recurring:
                for text in matching_texts:
                    disclosing_terms[text].add(word)
    for text in texts:
        entity_spans = identifiers(text)
        term_spans = [
            ("term", start, end)
            for word, (start, end), _ in tokenize_with_spans(
                text if entity_spans else ""
            )
            if word in disclosing_terms[text]
            and not any(s < end and start < e for _, s, e in entity_spans)
        ]
        yield sorted(entity_spans + term_spans, key=lambda span: span[1])


def run_sanitization(df, **policy):
    rows = records(sanitize(df, DisclosurePolicy(**policy)).sort("doc_id"))
    spans = [[tuple(span.values()) for span in row["private_spans"]] for row in rows]
    return spans, [row["sanitized_text"] for row in rows]


def test_identifiers_match_reference_patterns_and_are_masked(docs):
    fragments = [
        "a@b.c",
        "_",
        "@",
        ".",
        "-",
        " ",
        "+1",
        "(555)",
        "0",
        "256",
        "1.2.3.4",
        "😀",
        "x",
    ]
    fragments += ["4111 1111-1111 1111", "000000", "0" * 30 + "7"]
    rng = random.Random(3)
    cases = {
        "😀é jo@mail.example, 10.0.0.1!": "😀é [email], [ip]!",
        "+4222222222222 and a@b.c_d@e.f": "[phone] and [email][email]",
        "1.2.3.256, 4111111111111112 +12345678": "1.2.3.256, 4111111111111112 +12345678",
        "": "",
        None: None,
    }
    texts = [*cases, *("".join(rng.choices(fragments, k=25)) for _ in range(400))]
    # These inputs would overflow the stack or take quadratic time with the reference patterns.
    long_runs = [
        "a" * 300_000 + " @",
        "1" * 300_000,
        "1 " * 100_000,
        "x@y" + ".z" * 50_000,
    ]
    spans, masked = run_sanitization(docs(texts + long_runs), min_texts=10**6)
    assert spans == [*map(identifiers, texts), [], [], [], [("email", 0, 100_003)]]
    assert masked[: len(cases)] == list(cases.values())


def make_disclosure_corpus():
    """Build 200 texts: 4 with an email, "Zorblat" and "Quillon", and 2 more with just "Quillon".

    Disclosure scores: "Zorblat" 1, "Quillon" 1 + ln(4/6) / ln(50) = 0.896, "wrote" 0.
    """
    entity_texts = [
        f"Zorblat of Quillon wrote zorblat@mail.example on day{'x' * i}"
        for i in range(4)
    ]
    filler_texts = [f"of on wrote {generate_text(i, 5)}" for i in range(194)]
    return [*entity_texts, "of on wrote Quillon", "QUILLON wrote of on", *filler_texts]


def test_removes_or_generalizes_terms_by_disclosure_score(docs):
    texts = make_disclosure_corpus()
    spans, masked = run_sanitization(docs(texts))
    assert spans[0] == [("term", 0, 7), ("term", 11, 18), ("email", 25, 45)]
    assert masked[0] == " of [email-related] wrote [email] on day"
    assert masked[4:] == texts[4:]


def test_everywhere_policy_masks_terms_in_documents_without_the_entity(docs):
    texts = make_disclosure_corpus()
    _, masked = run_sanitization(docs(texts), everywhere=True, generalize_at=0.89)
    assert masked[4:] == [
        "of on wrote [email-related]",
        "[email-related] wrote of on",
        *texts[6:],
    ]


def test_exact_duplicates_do_not_count_as_cooccurrence_evidence(docs):
    duplicates = [(i // 2, "Zorblat wrote zorblat@mail.example") for i in range(20)]
    _, masked = run_sanitization(
        docs([*duplicates, *((20 + i, generate_text(i, 5)) for i in range(50))])
    )
    # Both words occur only with the email address, but only the name is part of it.
    assert masked[:20] == [" wrote [email]"] * 20


def test_removes_term_regardless_of_distance_from_entity(docs):
    bodies = [generate_text(i, 120) for i in range(3)]
    letters = [f"quillon\n{body}\njo@mail.example" for body in bodies]
    _, masked = run_sanitization(docs(letters + bodies * 50))
    assert masked == [f"\n{body}\n[email]" for body in bodies] + bodies * 50


def test_near_duplicates_do_not_count_as_cooccurrence_evidence(docs):
    note = f"nephrology recommends dialysis {generate_text('note', 150)}"
    notes = [
        note,
        f"{note} !",
        apply_random_edits(note, 1),
        apply_random_edits(note, 2),
    ]
    filler_texts = [generate_text(i, 5) for i in range(60)]
    _, masked = run_sanitization(
        docs([f"{text} jo@mail.example" for text in notes] + filler_texts)
    )
    assert masked == [f"{text} [email]" for text in notes] + filler_texts


def make_directories_and_letters():
    """Build overlapping contact directories and letters that list contacts with or without names."""
    rng = random.Random(8)
    people = [
        (f"{generate_text(i, 1, 'bcdfg')}x{i}", generate_text(-i, 1, "hjkmn") + "y")
        for i in range(60)
    ]
    contacts = [
        rng.choice([first, f"u{i}"]) + "@m.example"
        for i, (first, _) in enumerate(people)
    ]
    contacts[::7] = [f"+1 555 010 {1000 + i}" for i in range(0, 60, 7)]
    entries = [
        f"{first}, {rng.choice([last, last.title()])} {contact}"
        for (first, last), contact in zip(people, contacts)
    ]
    directories = ["\n".join(rng.sample(entries, size)) for size in (9, 20, 20, 45)]
    letters = [
        "\n".join(
            [
                generate_text(i, 25),
                *rng.sample(rng.choice([entries, contacts]), rng.randint(1, 3)),
            ]
        )
        for i in range(50)
    ]
    filler_texts = [
        f"{generate_text(-i, 20)} {rng.choice(people)[i % 2] * (i % 5 == 0)}"
        for i in range(300)
    ]
    return [
        *directories,
        directories[1],
        directories[2] + " !",
        *letters,
        letters[0],
        *filler_texts,
    ]


@pytest.mark.parametrize("low_limits", [False, True])
def test_all_spans_match_brute_force(docs, monkeypatch, low_limits):
    if low_limits:
        monkeypatch.setattr(disclosure, "LIST_ENTITIES", 1)
        monkeypatch.setattr(disclosure, "HOT_DOCUMENTS", 2)
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    texts = make_directories_and_letters()
    expected = list(reference_spans(texts))
    assert sum(kind == "term" for spans in expected for kind, _, _ in spans) > 200
    assert run_sanitization(docs(texts))[0] == expected


def test_sanitizes_text_with_25000_emails_within_time_limit(docs):
    directory = "".join(
        f"person{i} desk person{i}@mail.example\n" for i in range(25_000)
    )
    start_time = time.perf_counter()
    _, masked = run_sanitization(docs([directory, *["desk mail example"] * 20]))
    assert masked[0] == " desk [email]\n" * 25_000
    assert time.perf_counter() - start_time < 120


def test_removes_names_but_not_other_rare_words_for_single_document_entity(docs):
    body = f"{generate_text('body', 120)} on Monday"
    cases = {
        f"Zorblat. {body} oddly zorblat.02@mail.example": f". {body} oddly [email]",
        f"Vexley. {body} rarely jvexley7@mail.example": f". {body} rarely [email]",
        f"Ask for Quillon. {body} +1 555 010 0199": f"Ask for . {body} [phone]",
    }
    _, masked = run_sanitization(docs([*cases, *[body] * 50]))
    assert masked == [*cases.values(), *[body] * 50]


def test_query_matches_brute_force_and_uses_no_python_udfs(spark, data_root):
    result_df = queries.personal_data(spark, str(data_root / "sf0.01"))
    rows_by_id = {row["doc_id"]: row for row in records(result_df)}
    documents = read_parquet_rows(data_root / "sf0.01", "documents")
    for document, expected in zip(
        documents, reference_spans([row["text"] for row in documents])
    ):
        row, spans = rows_by_id.pop(document["doc_id"]), identifiers(document["text"])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert (
            row["base_sha256"] == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == serialized_spans.count(kind)
            for kind in REFERENCE_PATTERNS
        )
        assert row["spans"] == ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in expected
        )
    assert not rows_by_id
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().toString()
    )
