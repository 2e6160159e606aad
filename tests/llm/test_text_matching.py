"""Benchmark text, token alignment and spelling variants against plain Python versions of their rules."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest
from tokenizers import Tokenizer

from storepulse.llm import decontamination, spelling, token_alignment

DOCUMENTS = "doc_id long, text string, item_id string, size string"  # the last two clash with names used inside


def table(spark, texts):
    return spark.createDataFrame([(i, text, "x", "y") for i, text in texts], DOCUMENTS).repartition(3)


def words(text):
    folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


def benchmark_hits(texts, items):
    windows = {}
    for item, text in items:
        found = words(text)
        size = min(10, len(found))
        for at in range(len(found) - size + 1 if size else 0):
            windows.setdefault(tuple(found[at:at + size]), set()).add(item)
    out = []
    for doc, text in texts:
        found, hit, names = words(text), set(), set()
        for window, holders in windows.items():
            for at in range(len(found) - len(window) + 1):
                if tuple(found[at:at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    names |= holders
        out.append((doc, len(found), len(hit), sorted(str(n) for n in names if n is not None)))
    return out


def test_benchmark_text_equals_a_plain_search(spark):
    rng = random.Random(5)
    made_up = lambda n: " ".join(rng.choice(["red", "Blue", "über", "x1", "day", "sun"]) for _ in range(n))
    items = [(i, made_up(rng.choice([1, 2, 3, 7, 9, 10, 11, 14, 30]))) for i in range(12)]
    items += [(3, "one more row of item three, with ten words in it"), (90, None), (91, "?!"), (92, items[5][1]), (None, "nameless")]
    texts = [(i, made_up(rng.randrange(60))) for i in range(40)]
    texts += [(i + 40, f"{made_up(4)}. {text or ''}, {made_up(5)}") for i, (_, text) in enumerate(items)]
    texts += [(7, "nameless row with an id twice"), (None, "ten words in it"), (80, None), (81, ""), (82, " -- "),
              (83, (made_up(20_000) + " ") + (items[7][1] or ""))]
    found = decontamination.find_benchmark_text(table(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    got = [(r["doc_id"], r["n_words"], len({w for s in r["spans"] for w in range(s["first"], s["end"])}), r["items"])
           for r in found.collect()]
    order = lambda row: (row[0] is None, row[0] or 0, row[1:])
    assert sorted(got, key=order) == sorted(benchmark_hits(texts, items), key=order)
    report = decontamination.contamination_report(table(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r["n_words"], r["n_hit"], r["n_items"]) for r in report.collect()) == sorted((n, h, len(i)) for _, n, h, i in got)


def test_benchmark_text_of_empty_tables(spark):
    items = spark.createDataFrame([], "item_id long, text string")
    clean = decontamination.contamination_report(table(spark, [(1, "some words")]), items).collect()
    assert [(r["n_words"], r["n_hit"], r["contaminated"]) for r in clean] == [(2, 0, False)]
    assert decontamination.contamination_report(table(spark, []), items).count() == 0


@pytest.fixture(scope="module")
def tokenizers():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return token_alignment.TokenizerPair(*token_alignment._models(None, None))


TEXTS = ["The reader's token ids, 2024.", "two  spaces\n\n and lines;\r\n  end ", "é日本語の文章、テスト。" * 30, "<s> a▁b", "<|endoftext|> x",
         "　wide　 space\x1c!\x1c", "aaaa" * 90, "xa" + " " * 3000 + "!" * 2001 + "=-" * 900, "a  b " * 60 + "don't we'll 'tis", "", None, " ", "🙂🙂 ok\t\tfine"]


def aligned(pair, text):
    """Groups of ids between places where tokens of both end, from the models' ids of the whole text."""
    if not text:
        return []
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_alignment.BYTE_MODEL))
    library.encode_special_tokens = True
    a, b = library.encode(" " + text, add_special_tokens=False).ids, pair.b.encode(text)
    if not pair.gives_back(" " + text, " " + text, a, b):
        return []
    ends = lambda ids, sizes: [sum(len(sizes[i]) for i in ids[:k + 1]) for k in range(len(ids))]
    a_ends, b_ends, low, groups = ends(a, pair.a_bytes), ends(b, pair.b_bytes), 0, []
    for high in sorted({*a_ends} & {*b_ends}):
        groups.append(([i for i, e in zip(a, a_ends) if low < e <= high], [i for i, e in zip(b, b_ends) if low < e <= high]))
        low = high
    return groups


@pytest.mark.parametrize("part", [40, token_alignment.PART])
def test_alignment_equals_the_tokenizers_own_ids(spark, tokenizers, part):
    rows = token_alignment.align(table(spark, enumerate(TEXTS)), part=part).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        groups = aligned(tokenizers, TEXTS[row["doc_id"]])
        links = Counter(a * len(tokenizers.b_bytes) + b for left, right in groups for a in left for b in right)
        assert row["groups"] == ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups), row["doc_id"]
        assert dict(zip(row["pairs"], row["times"])) == links
        assert (row["n_a"], row["n_b"], row["n_groups"]) == (
            sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups))


def test_fragments_combine_in_any_order(tokenizers):
    size = len(tokenizers.b_bytes)
    for text in filter(None, TEXTS):
        parts = [tokenizers.fragment(*part) for part in tokenizers.cut(text, 5)]
        left = parts[0]
        for part in parts[1:]:
            left = tokenizers.join(left, part)
        right = parts[-1]
        for part in parts[-2::-1]:
            right = tokenizers.join(part, right)
        assert left == right
        assert left.whole(size) == token_alignment.Groups.of(aligned(tokenizers, text), size)


def test_alignment_report_counts_documents_with_each_pair(spark, tokenizers):
    texts = [(1, "the sun"), (1, "the sun"), (2, "the the moon"), (None, "sun"), (4, None)]
    rows = token_alignment.alignment_report(table(spark, texts)).collect()
    links = {text: [(a, b) for left, right in aligned(tokenizers, text) for a in left for b in right] for _, text in texts}
    count = Counter(pair for _, text in texts for pair in {*links[text]})
    best = {a: max(n for (other, _), n in count.items() if other == a) for a, _ in count}
    expected = sorted((len(links[text]), sum(count[p] == best[p[0]] for p in links[text]), sum(count[p] for p in links[text]))
                      for _, text in texts)
    assert sorted((r["n_links"], r["n_best"], r["count_sum"]) for r in rows) == expected
    assert [r["groups_sha256"] for r in rows if r["doc_id"] == 4] == [""]
    assert token_alignment.alignment_report(table(spark, [])).count() == 0


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("block", [2048, 8])
def test_spelling_variants_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)  # a small one deals common halves into tiles
    rng = random.Random(9)
    stems = ["farmer", "balcony", "Élégance", "aaaaaaa"]
    uses = Counter()
    for _ in range(150):  # made-up misspellings, some several edits away
        word = rng.choice(stems)
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "e", "é"]) + word[at + rng.randrange(2):]
        uses[word] += rng.choice([1, 3, 5, 6, 40, 200])
    tokens = [word for word, n in uses.items() for _ in range(n)]
    rng.shuffle(tokens)
    texts = [(i // 2, " ".join(tokens[i::30])) for i in range(30)] + [(None, None), (3, ""), (4, "short of it")]
    n = Counter(w for w in ("".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in tokens) if len(w) >= 6)
    n = {word: count for word, count in n.items() if count >= 5}
    near = {word: [other for other in n if one_edit(word, other)] for word in n}
    form = {word: min(others, key=lambda other: (-n[other], other)) for word, others in near.items() if others}
    form = {word: other for word, other in form.items() if n[other] >= 5 * n[word]}

    def root(word):
        return root(form[word]) if word in form else word

    rows = spelling.spelling_variants(table(spark, texts)).collect()
    assert sorted((r["word"], r["form"] or "", r["root"], r["n"], r["n_near"], r["form_n"] or 0) for r in rows) == sorted(
        (word, form.get(word, ""), root(word), n[word], len(near[word]), n[form[word]] if word in form else 0) for word in n)
    assert len(n) > 30 and form


def test_spelling_of_empty_tables(spark):
    assert spelling.spelling_variants(table(spark, [])).count() == 0
    assert spelling.spelling_variants(table(spark, [(1, None)])).count() == 0
