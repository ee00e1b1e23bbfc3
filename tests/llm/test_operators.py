"""Operators against brute force, exact round trips and held-out accuracy. All
texts here are made up for the tests."""

import hashlib
import itertools
import os
import random
import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from storeledger.llm import compression_bands, decontamination, merge_dropout, near_duplicates, repeated_bytes
from storeledger.llm import shard_tree, token_records, web_archive, word_language

SCHEMA = "doc_id long, text string, shard string, digest int"
ODD = [(900, None), (901, ""), (902, "  \n \t"), (903, "one two"), (904, "one two"), (None, "no id at all"), (905, "é▁ 日本語 🙂 <|endoftext|>  x")]


def prose(rnd, n):
    return " ".join(rnd.choice("ka lo mi ten sur pol gar ven dut rim".split()) + rnd.choice("a e i o u an er".split()) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(3)
    texts = [prose(rnd, rnd.randint(20, 150)) for _ in range(25)]
    for base in texts[:6]:
        for _ in range(5):
            words = base.split()
            words[rnd.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    texts += texts[:5] + ["la " * 200, texts[7] + "\n" + texts[8], "z" * 700]
    return [*enumerate(texts), *ODD]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "clash", 1) for i, t in rows], SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicate_groups(docs, none, rows):
    sets = {i: shingles(t) for i, t in rows if i is not None}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 85 * len(sets[a] | sets[b]) and group[a] > group[b]:
                    group[a], changed = group[b], True
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert {i: found[i] for i in sets} == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert near_duplicates.near_duplicate_groups(none).count() == 0


def test_repeated_bytes(docs, none, rows):
    seen, want = set(), {}
    for i, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 99):
            part = data[p:p + 100]
            if part in seen:
                gone[p:p + 100] = b"\1" * 100
            seen.add(part)
        rest = bytes(x for x, g in zip(data, gone, strict=True) if not g)
        want[i] = (len(data) - len(rest), hashlib.sha256(rest).hexdigest())
    found = {r.doc_id: (r.n_removed, r.kept_sha256) for r in repeated_bytes.remove_repeated_bytes(docs).collect()}
    assert {i: found[i] for i in want} == want
    assert repeated_bytes.remove_repeated_bytes(none).count() == 0


def test_contained_items(spark, docs, none, rows):
    words = rows[3][1].split()
    items = spark.createDataFrame([(1, " ".join(words[2:16])), (2, " ".join(words[2:16]).upper()), (3, "nothing like this occurs in any text here"), (4, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.n_items) for r in decontamination.contained_items(docs, items).collect()}
    item = shingles(" ".join(words[2:16]))
    assert found == {(i, 1, 2) for i, t in rows if len(item & shingles(t)) >= 0.8 * len(item)}
    assert decontamination.remove_contaminated(docs, items).count() == len(rows) - len(found)
    assert decontamination.contained_items(none, items).count() == decontamination.contained_items(docs, items.limit(0)).count() == 0


def test_short_items_are_found_inside_long_texts(spark, docs, rows):
    words = rows[3][1].split()
    texts = [" ".join(words[6:9]), " ".join(words[10:14]), words[0], "one two", " ".join(words[2:16])]
    items = spark.createDataFrame([*enumerate(texts)], "item_id long, text string")
    want = set()
    for i, item in enumerate(texts):
        part = item.split()
        for doc_id, text in rows:
            own = (text or "").split()
            runs = [own[k:k + len(part)] for k in range(len(own) - len(part) + 1)]
            if i == 4:
                hit = len(shingles(item) & shingles(text)) >= 0.8 * len(shingles(item))
            else:
                hit = part in runs if len(part) >= 3 else part == own
            want |= {(doc_id, i)} if hit else set()
    found = [(r.doc_id, r.item_id) for r in decontamination.contained_items(docs, items).collect()]
    # Rows with the same id and text are one document, and so are those in the set above.
    assert sorted(found, key=str) == sorted(want, key=str) and {i for _, i in want} >= {0, 1, 3, 4}


def test_forward_backward_equals_all_label_sequences():
    draw, lengths, k = np.random.default_rng(4), np.array([3, 1, 5]), 3
    scores, moves = draw.normal(size=(9, k)), draw.normal(size=(k, k))
    want, pairs, start = np.zeros((9, k)), np.zeros((k, k)), 0
    for n in lengths:
        paths = list(itertools.product(range(k), repeat=int(n)))
        weight = np.exp([sum(scores[start + t, y] for t, y in enumerate(p)) + sum(moves[a, b] for a, b in itertools.pairwise(p)) for p in paths])
        for p, w in zip(paths, weight / weight.sum(), strict=True):
            for t, y in enumerate(p):
                want[start + t, y] += w
            for a, b in itertools.pairwise(p):
                pairs[a, b] += w
        start += n
    found, found_pairs = word_language.forward_backward(scores, lengths, moves)
    assert np.allclose(found, want) and np.allclose(found_pairs, pairs)


def test_text_without_spaces_is_judged_by_all_its_characters():
    assert word_language.letters("ab 12 " + "x" * 64) == ["ab", "x" * 64]
    assert "".join(word_language.letters("語" * 1000 + " ab")) == "語" * 1000 + "ab"
    # Two made-up scripts: the first 30 characters are of one, the other 970 of the other.
    model = word_language.fit([("あいうえお かきくけこ " * 50, "one"), ("абвгд ежзик " * 50, "two")])
    number, *_ = word_language.label(["あいうえお" * 6 + "абвгдежзик" * 97], model)
    assert model.languages[number[0]] == "two"


def test_token_records_hold_the_library_ids(docs, none, rows, tmp_path, tokenizer_dir):
    file = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    assert tokenizer.encode(dict(rows)[905], add_special_tokens=False).ids.count(tokenizer.token_to_id("<|endoftext|>")) == 1
    manifest = token_records.write_token_records(docs, str(tmp_path / "all"), file, end_id=2)
    found, start = token_records.read_token_records(manifest, str(tmp_path / "all")).collect(), 0
    texts = dict(rows)
    for r in sorted(found, key=lambda r: (r.doc_id is not None, r.doc_id)):
        ids = [*tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 2]
        data = b"".join(i.to_bytes(4, "little") for i in ids)
        assert (r.start, r.n_tokens, r.ids_crc32, bytes(r.ids)) == (start, len(ids), zlib.crc32(data), data)
        start += len(ids)
    assert len(found) == len(rows)
    empty = token_records.write_token_records(none, str(tmp_path / "none"), file, end_id=2)
    assert token_records.read_token_records(empty, str(tmp_path / "none")).count() == 0


def test_merge_dropout_is_lossless_and_exact_without_dropout(docs, rows, tokenizer_dir):
    file = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    library, plain = SentencePieceProcessor(model_file=file), merge_dropout.MergeDropout(file, 0, 0)
    spaced = [(0, "a" + " " * n + "b" + " " * (40 - n)) for n in range(1, 40)]
    assert all(plain.encode(t).tolist() == library.encode(t) for _, t in rows + spaced if t and "▁" not in t)
    first = {r.doc_id: (r.token_ids, r.lossless) for r in merge_dropout.encode_documents(docs, file, seed=1).collect()}
    again = {r.doc_id: r.token_ids for r in merge_dropout.encode_documents(docs, file, seed=1).collect()}
    other = {r.doc_id: r.token_ids for r in merge_dropout.encode_documents(docs, file, seed=2).collect()}
    assert all(ok for _, ok in first.values()) and {k: v for k, (v, _) in first.items()} == again != other


def test_merge_dropout_cuts_each_occurrence_anew(tokenizer_dir):
    coder = merge_dropout.MergeDropout(os.path.join(tokenizer_dir, "piece_bpe_32k.model"), 0.1, 0)
    text = " ".join(["understanding"] * 2000)

    def cuts(document):
        pieces = "|".join(coder.pieces[i].decode() for i in coder.encode(text, document))
        return [x.rstrip("|") for x in pieces.split(" ")[1:]]

    first, (plain, steps) = cuts(1), plain_agenda(coder, SentencePieceProcessor(model_file=os.path.join(tokenizer_dir, "piece_bpe_32k.model")), " understanding", lambda n: False)
    assert len(first) == 2000 and len(set(first)) > 10 and first != cuts(2)
    whole = "|".join(coder.pieces[i].decode() for i in plain)[1:]
    assert 0.9 ** steps - 0.04 < first.count(whole) / 2000 < 0.9


def plain_agenda(coder, model, word, skipped):
    """Ids of one word, cut by a plain loop over its candidates, and their number."""
    symbols = [c if c != "▁" else None for c in word.replace(" ", "\0")]
    symbols = ["▁" if c == "\0" else c for c in symbols]
    barred, number = set(), 0
    known = {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
    while True:
        pairs = [(-known[a[0] + b[0]], i) for i, (a, b) in enumerate(zip(named(symbols), named(symbols)[1:])) if a[0] + b[0] in known and (a[1], b[1]) not in barred]
        if not pairs:
            break
        i = min(pairs)[1]
        if skipped(number):
            barred.add((named(symbols)[i][1], named(symbols)[i + 1][1]))
        else:
            symbols[i:i + 2] = [symbols[i] + symbols[i + 1]]
        number += 1
    return [j for s in symbols for j in ([model.piece_to_id(s)] if s in known else [int(coder.byte_ids[b]) for b in (s or "▁").encode()])], number


def named(symbols):
    """Each symbol with the range of characters that it covers; "\n" stands for one that never joins."""
    out, at = [], 0
    for s in symbols:
        out.append((s or "\n\n", (at, at + len(s or "x"))))
        at += len(s or "x")
    return out


def test_merge_dropout_skips_what_a_plain_agenda_skips(tokenizer_dir):
    file = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    coder, model, rnd = merge_dropout.MergeDropout(file, 0.2, 3), SentencePieceProcessor(model_file=file), random.Random(1)
    words = ["understanding", "a", "zzzzzzzz", "日本語🙂", "▁x▁", "internationalization,", "é", "s" * 60, " " * 21 + "x", "".join(rnd.choice("etaoin") for _ in range(90)), "x\ny"]
    text = "  ".join(rnd.choice(words) for _ in range(150)) + " "
    expected = []
    for position, word in enumerate(merge_dropout.words_of(text)):
        place = (np.array([77], np.uint64) ^ coder.seed) + np.array([position], np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        expected += plain_agenda(coder, model, word, lambda n: bool(coder.skips(place, n)[0]))[0]
    found = coder.encode(text, 77)
    assert found.tolist() == expected and coder.decode(found) == text


def test_shards(docs, none, rows):
    placed = shard_tree.shard_documents(docs, shard_tree.topology(16), shard_tree.topology(17)).collect()
    assert len(placed) == len(rows) and all(r.grown_shard in (r.shard, 16) for r in placed)
    for shard in {r.shard for r in placed}:
        assert sorted(r.slot for r in placed if r.shard == shard) == list(range(sum(r.shard == shard for r in placed)))
    assert shard_tree.shard_documents(none, shard_tree.topology(2), shard_tree.topology(3)).count() == 0


def test_compression_quality(docs, rows):
    found = {r.doc_id: r for r in compression_bands.compression_quality(docs).collect()}
    assert found[7].kept and not found[900].kept
    repetitive = next(i for i, t in rows if t and t.startswith("la la"))
    assert found[repetitive].base_failed and found[repetitive].n_repeat_words == 200


def test_archive_returns_every_page(spark, tmp_path):
    pages = [(i, None if i % 7 == 0 else f"http://www.site{i % 3}.org/a b?{i % 5}", None if i % 5 == 0 else f"<p>{i % 4}</p>") for i in range(60)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    folder = str(tmp_path)
    index = web_archive.build_index(web_archive.write_archives(df, folder, "2024-01-01T00:00:00Z"), folder)
    found = {r.page_id: r for r in web_archive.read_records(web_archive.look_up(df, index), folder).collect()}
    first = {}
    for i, _, html in pages:
        holder = first.setdefault(html or "", i)
        assert (found[i].refers_to, found[i].payload_bytes) == (None if holder == i else holder, len(html or ""))
        assert bytes(found[holder].payload).decode() == (html or "")


def test_language_of_unseen_texts(spark, none):
    rnd = random.Random(5)
    sounds = {"aa": ["kala", "mita", "sana", "tupa"], "bb": ["wroth", "schlep", "gruff", "thrum"]}
    def text(lang):
        return " ".join(rnd.choice(sounds[lang]) + rnd.choice("abcdef") for _ in range(40))
    model = word_language.train(spark.createDataFrame([(text(x), x) for x in sounds for _ in range(30)] + [(None, "aa"), ("x", None)], "text string, lang string"))
    unseen = [(1, text("aa")), (2, text("bb")), (3, None), (4, "123 !"), (5, text("aa") + " " + text("bb"))]
    found = {r.doc_id: r for r in word_language.identify(spark.createDataFrame(unseen, "doc_id long, text string"), model).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 4)] == ["aa", "bb", "und", "und"]
    assert found[5].n_switches == 1
    assert word_language.identify(none, word_language.train(none.selectExpr("text", "text lang"))).count() == 0
