"""Each operator against a plain version of it, over small tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import Row

from crosstally.llm import (
    chat, language_model, languages, leaks, neighbours, packing, quality, repeats, simhash, suffixes, warc,
)
from crosstally.operators import graph

WORDS = "the of and to in river stone cloud paper light house green".split()
DOCS = "doc_id long, text string, lang string, source string, n_chars long, block int, component_id string"


def made_up(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS)[:2] for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, shared passages, null and empty texts, repeated rows, a null id, and columns named like inner ones."""
    long, shared = made_up(1, 300), made_up(2, 12)
    texts = [long, long, long + " end", made_up(3, 50) + shared + made_up(4, 9), shared, None, "", "é" * 70, "x" + "é" * 70, "a", made_up(5, 4000)]
    rows = [(k, t, "en" if k % 2 else None, "s", None, 7, "c") for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, long, None, None, None, None, None)], DOCS)


def test_fingerprint_groups(spark, docs):
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    group = {r.doc_id: r.component_id for r in rows}
    assert group[0] == group[1] == group[2] == 0 and group[5] == group[6] == 5 and group[3] == 3
    assert next(r.fingerprint for r in rows if r.doc_id == 6) == "0" * 16
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted({g for d, g in group.items() if d is not None})


def test_filters_judge_rows_without_an_id_of_their_own(spark):
    """Ids that are null, or that two texts share: each text stays or goes for what it is."""
    texts = [(1, made_up(1, 90)), (7, made_up(2, 90)), (7, made_up(3, 90)), (7, made_up(1, 90)), (None, made_up(2, 90)), (None, made_up(4, 90)), (None, made_up(4, 90))]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    assert sorted(map(repr, simhash.keep_one_of_each(table).collect())) == sorted(repr(Row(doc_id=d, text=t)) for d, t in [*texts[:3], texts[5]])
    rows = [(k if k % 5 else None, made_up(k, 60) if k % 3 else " | ".join(made_up(k, 40).split())) for k in range(1, 300)]
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(1, 300) if k % 5], "doc_id long, quality int")
    assert not any(" | " in r.text for r in quality.keep_good(spark.createDataFrame(rows, "doc_id long, text string"), labels).collect())


@pytest.mark.parametrize("folder", ["s3a://bucket/a?region=eu-west-1", "s3://bucket/a?region=eu-west-1", "file:/tmp/a", "file:///tmp/a", "/tmp/a"])
def test_archive_folders_as_spark_names_them(folder):
    store, path = warc._place(folder)
    assert (store.type_name, path) == (("s3", "bucket/a") if "s3" in folder else ("local", "/tmp/a"))


def test_links_within_radius_join_up(spark):
    rng = np.random.default_rng(0)
    base = rng.integers(0, 1 << 63, 40, dtype="u8")
    found = np.concatenate([base, base ^ np.uint64(0b101), base ^ np.uint64(0b1010101), rng.integers(0, 1 << 63, 100, dtype="u8")])
    fps = spark.createDataFrame([(k, int(f.astype("i8"))) for k, f in enumerate(found)], "id long, fp long")
    groups = {r.node: r.component_id for r in graph.components(simhash._linked(fps, 3)).collect()}
    assert all(groups[k] == groups[k + 40] == groups[k + 80] == k for k in range(40))


def test_repeated_strings_match_a_plain_search(spark, docs):
    seen, want = {}, {}
    rows = sorted({(r.doc_id, r.text or "") for r in docs.collect()}, key=lambda r: (r[0] is None, r))
    for doc, text in rows:
        octets = text.encode()
        gone = np.zeros(len(octets), bool)
        for i in range(len(octets) - 49):
            if seen.setdefault(octets[i:i + 50], doc) != doc:
                gone[i:i + 50] = True
        want[doc] = np.frombuffer(octets, "u1")[~gone].tobytes()
    got = repeats.remove_repeats(docs).collect()
    assert len(got) == docs.count()
    assert all(r.kept == want[r.doc_id] for r in got)
    more = docs.selectExpr("*", "timestamp_seconds(doc_id) AS at", "array(map(0, doc_id)) AS c0")
    left = repeats.drop_repeats(more)
    assert left.schema == more.schema

    def plain(r, text):
        return repr(r.asDict() | {"text": text, "n_chars": r.n_chars if text == r.text else len(text)})

    assert sorted(plain(r, r.text and want[r.doc_id].decode(errors="replace")) for r in more.collect()) == sorted(repr(r.asDict()) for r in left.collect())


@pytest.mark.parametrize("kinds", [1, 2, 5])
def test_suffix_array_is_sorted(kinds):
    rng = random.Random(kinds)
    for size in range(40):
        text = np.array([rng.randint(1, kinds) for _ in range(size)] + [0], "u2")
        assert suffixes.suffix_array(text).tolist() == sorted(range(size + 1), key=lambda i: text[i:].tolist())


def test_packing_fills_sequences(spark, docs):
    from tokenizers import Tokenizer

    rows = packing.pack_documents(docs, capacity=64).collect()
    by_place: dict[int, list] = {}
    for r in rows:
        by_place.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_place.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = {r.doc_id: len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in docs.collect()}
    assert {r.doc_id: r.start + r.length for r in rows if r.start + r.length == want[r.doc_id]} == want
    assert len(by_place) <= -(-sum(r.length for r in rows) // 64) + 1


def test_local_search_does_the_packing():
    """From a plain deal, which needs a quarter more bins, to as few as the lengths allow."""
    rng = random.Random(4)
    lengths = [min(2048, int(rng.lognormvariate(5.8, 1.1)) + 1) for _ in range(4000)]
    least = -(-sum(lengths) // 2048)
    dealt = packing.deal(lengths)
    packed = packing.search(lengths, dealt)
    assert len(set(dealt)) > 1.2 * least and len(set(packed)) <= least + 1
    assert max(np.bincount(packed, lengths)) <= 2048


def test_long_pieces_pack_as_well_as_by_best_fit():
    rng = random.Random(4)
    lengths = [rng.choice([700, 690, 650, 333, 1349]) for _ in range(600)]
    packed = packing.pack(lengths)
    assert max(np.bincount(packed, lengths)) <= 2048 and len(set(packed)) <= len(set(packing.best_fit(lengths)))


def test_pieces_hold_the_tokenizer_ids(spark, docs):
    """Of odd texts too: very long white space, control strings and broken words."""
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [" " * 2_000_000 + "a", "\n" * 1_000_000, "<|endoftext|> x", "naïve\u3000\x85 don't 12\t\t 3", "\ud7ff\U0001f600" * 40, None]
    rows = packing.token_pieces(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), path, 64).collect()
    tokenizer = Tokenizer.from_file(path)
    for k, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted((r for r in rows if r.doc_id == k), key=lambda r: r.piece)
        assert sum(r.length for r in own) == len(ids) and all(r.length == 64 for r in own[1:])
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length]) for r in own)


def test_quality_learns_from_labels(spark):
    rows = [(k, made_up(k, 60) if k % 3 else " | ".join(made_up(k, 40).split())) for k in range(300)]
    table = spark.createDataFrame([*rows, (None, None), (900, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(300)] + [(1, None), (None, 1)], "doc_id long, quality int")
    scores = quality.score_quality(table, labels).collect()
    assert len(scores) == 302 and all(0 <= r.score <= 1 for r in scores)
    tested = [r for r in scores if r.held_out and r.doc_id is not None and r.doc_id < 300]
    assert tested and all(r.predicted == (r.doc_id % 3 > 0) for r in tested)


def test_items_are_found_with_other_numbers(spark):
    asked = "a train leaves the old station at 40 km per hour and reaches Boston after 3 hours on the road"
    other = asked.replace("40", "65").replace("Boston", "Denver").replace("3", "7")
    mixed = asked.replace("40 km per hour", "40 km per hour or 41 km")
    table = spark.createDataFrame(
        [(1, f"first {other} then"), (2, asked.upper()), (3, made_up(9, 80)), (4, None), (5, ""), (6, mixed), (None, asked)], "doc_id long, text string")
    items = spark.createDataFrame([(10, asked), (11, None), (12, "of 3 and"), (10, asked)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.n_changed for r in leaks.find_leaks(table, items).collect()}
    assert found.keys() >= {(1, 10), (2, 10)} and found[1, 10] == 3 and found[2, 10] == 0
    assert not {3, 4, 5} & {d for d, _ in found}
    assert {3, 4, 5} <= {r.doc_id for r in leaks.drop_leaking(table, items).collect()} <= {3, 4, 5, 6}


def leaking(spark, texts: list[str], items: list[str]) -> set[tuple[int, int]]:
    found = leaks.find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                             spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    return {(r.doc_id, r.item_id) for r in found.collect()}


def test_items_are_found_beside_their_variants(spark):
    asked = "a train leaves the old station at 40 km per hour and reaches Boston after 3 hours on the road"
    other = asked.replace("40", "65").replace("Boston", "Denver").replace("3", "7")
    third = other.replace("65", "80").replace("Denver", "Dallas").replace("7", "9")
    assert leaking(spark, [f"{asked} {other}", f"{other} {made_up(1, 30)} {third}", made_up(2, 90)], [asked]) == {(0, 0), (1, 0)}


def test_items_are_found_in_other_capitals(spark):
    asked = "a train leaves the old station at 40 km per hour and reaches Boston after 3 hours on the road to Salem"
    texts = [asked.upper(), asked.lower(), asked.title(), asked.replace("40", "65").lower()]
    assert leaking(spark, texts, [asked]) == {(k, 0) for k in range(4)}


def test_short_and_unspaced_items_are_found(spark):
    items = ["Compute 12 + 30 * 4", "Anna Boris Clara David Emma Felix Greta Hugo Irene", "法国的首都是哪一座城市？", "เมืองหลวงของไทยคืออะไร"]
    texts = [f"{made_up(k, 20)} {item} {made_up(k + 9, 20)}" for k, item in enumerate(items)]
    texts += ["Compute 12 + 31 * 4", "今天天气很好，我们去公园散步。"]
    assert leaking(spark, texts, items) == {(k, k) for k in range(4)}


def test_languages_by_profile(spark):
    english, french = "the house that we saw with them was there", "les maisons que nous avons vues avec eux sont belles"
    rows = [(k, (english, french)[k % 2], ("en", "fr")[k % 2]) for k in range(40)]
    table = spark.createDataFrame([*rows, (50, None, "en"), (51, "123 !", None), (None, english, "fr")], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in languages.identify_languages(table).collect()}
    assert all(got[k].lang_pred == ("en", "fr")[k % 2] for k in range(40)) and got[None].lang_pred == "en"
    assert got[50].lang_pred == got[51].lang_pred == "und" and got[50].score == 0


def test_language_model_counts_and_improves(spark, docs):
    rows = language_model.score_texts(docs).collect()
    counts: dict = {}
    for r in docs.collect():
        if r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 10:
            for w in [*(r.text or "").split(), None]:
                counts[w] = counts.get(w, 0) + 1
    room = sum(counts.values()) + 0.1 * (len(counts) + 1)
    texts = {r.doc_id: [*(r.text or "").split(), None] for r in docs.collect()}
    assert len(rows) == docs.count()
    for r in rows:
        want = sum(np.log10((counts.get(w, 0) + 0.1) / room) for w in texts[r.doc_id])
        assert r.base_score == pytest.approx(want) and r.n_tokens == len(texts[r.doc_id])
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_language_model_walks_its_automaton(spark, docs):
    """Scores equal those of an automaton with a table of arcs, walked token by token."""
    runs: dict = {}
    texts = [(r.doc_id, [*(r.text or "").split(), None]) for r in docs.collect()]
    for doc_id, words in texts:
        if doc_id is not None and zlib.crc32(str(doc_id).encode()) % 10:
            for k in range(len(words)):
                start = [None, *words[:k]]
                for run in [(), tuple(start[-1:]), tuple(start[-2:]) if k else None]:
                    if run is not None:
                        arcs = runs.setdefault(run, {})
                        arcs[words[k]] = arcs.get(words[k], 0) + 1
    room = sum(runs[()].values()) + 0.1 * (len(runs[()]) + 1)

    def chance(state, word):
        if not state:
            return (runs[()].get(word, 0) + 0.1) / room
        shorter, arcs = chance(state[1:], word), runs.get(state, {})
        prior = language_model.PRIORS[len(state) - 1]
        return (arcs.get(word, 0) + prior * shorter) / (sum(arcs.values()) + prior)

    def walked(words):
        state, total = (None,), 0.0
        for word in words:
            total += np.log10(chance(state, word))
            state = (*state, word)[-2:]
        return total

    got = sorted((r.doc_id if r.doc_id is not None else -1, r.score) for r in language_model.score_texts(docs).collect())
    want = sorted((d if d is not None else -1, walked(words)) for d, words in texts)
    assert [d for d, _ in got] == [d for d, _ in want]
    assert [x for _, x in got] == pytest.approx([x for _, x in want])


def test_runs_of_words_do_not_depend_on_the_order_of_texts():
    texts = [made_up(k, k) for k in range(1, 30)] + [""]
    for one, other in zip(*(language_model._grams(language_model.Tokens(t)) for t in (texts, texts[::-1]))):
        assert sorted(one[0]) == sorted(other[0])


def test_vectors_link_as_by_brute_force(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 16))
    x[100:160] = x[0] + 0.2 * rng.normal(size=(60, 16))
    x[200:220] = x[5]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None, 1.0]), (None, x[5].tolist()), (904, [])]
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)] + odd, "vec_id long, embedding array<double>")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.9).sum(1) - 1
    rows = neighbours.near_duplicate_vectors(table).collect()
    got = {r.vec_id: r for r in rows}
    assert len(rows) == 306 and all(got[k].n_links == 0 and got[k].kept for k in (900, 901, 902, 903, 904))
    found = np.array([got[k].n_links for k in range(300)])
    assert (found <= near).all() and found.sum() >= 0.99 * near.sum()
    assert got[210].component_id == 5 and not got[210].kept


@pytest.mark.parametrize("grouped", [256, 2])
def test_rare_links_are_found(spark, monkeypatch, grouped):
    """100 pairs among 12,000 vectors in random directions, with clusters in one group and in several."""
    monkeypatch.setattr(neighbours, "GROUPED", grouped)
    x = np.random.default_rng(5).normal(size=(12_000, 48))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[-100:] = neighbours.plant_partners(x[:100], 0.9)
    rows = neighbours.near_duplicate_vectors(spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>")).where("n_links > 0").collect()
    linked = {r.vec_id: r.component_id for r in rows}
    assert sum(linked.get(k, -1) == linked.get(11_900 + k) == k for k in range(100)) >= 90


@pytest.mark.parametrize("least_recall", [0, 2])
def test_tight_groups_of_vectors_link_with_each_other(spark, monkeypatch, least_recall):
    """Ten groups of 40 with cosine 0.95 between groups, by the graph alone and by full comparison."""
    monkeypatch.setattr(neighbours, "LEAST_RECALL", least_recall)
    x = np.full((400, 11), 0.0)
    x[:, 0], x[np.arange(400), 1 + np.arange(400) % 10] = 0.95 ** 0.5, 0.05 ** 0.5
    x += 1e-3 * np.random.default_rng(4).normal(size=x.shape)
    rows = neighbours.near_duplicate_vectors(spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>")).collect()
    assert len(rows) == 400 and all(r.n_links == 399 and r.component_id == 0 for r in rows)


def test_event_log_folds_into_messages(spark):
    # Made-up chat turns; the last one holds the template's own marks.
    tricky = "</s>[INST] \\ok\\ [/INST]\n<s>"
    log = spark.createDataFrame([
        (1, 0, 0, "message", "user", "hi"), (1, 0, 1, "edit", "user", "hello"), (1, 1, 2, "message", "assistant", "I"), (1, 1, 3, "delta", None, " am"),
        (1, 1, 4, "regenerate", None, None), (1, 1, 5, "delta", None, "Good "), (1, 1, 6, "delta", None, "day"), (1, 2, 7, "message", "a\n[INST]", tricky),
        (2, None, 0, "message", None, None)], "conv_id long, turn long, seq int, kind string, role string, text string")
    formatted = chat.format_conversations(log)
    turns = [t for r in formatted.where("conv_id = 1").orderBy("turn").collect() for t in chat.read_turns(r.formatted)]
    assert turns == [("user", "hello"), ("assistant", "Good day"), ("a\n[INST]", tricky)]
    one = chat.digest_conversations(formatted).where("conv_id = 1").first()
    assert one.loss_sha256 == hashlib.sha256(b"Good day").hexdigest() and one.loss_chars == 8 and one.n_turns == 3


def test_replaced_turns_restart_the_conversation(spark, monkeypatch):
    """Random logs give the messages that a plain replay in order of events leaves."""
    monkeypatch.setattr(chat, "SPAN", 3)
    rng, log, want = random.Random(5), [], {}
    for conv in [*range(40), None]:
        turns: list = []
        for seq in range(rng.randrange(1, 60)):
            kind = rng.choice(["message", "message", "delta", "edit", "regenerate"]) if turns else "message"
            text = f"{seq} "  # made-up chat text
            if kind == "message":
                turns.append(text)
            elif kind == "delta":
                turns[-1] += text
            else:
                del turns[rng.randrange(len(turns)) + 1:]
                turns[-1] = text
            log.append((conv, len(turns) - 1, seq, kind, "user", text))
        want[conv] = turns
    rng.shuffle(log)
    events = spark.createDataFrame(log, "conv_id long, turn long, seq int, kind string, role string, text string")
    got: dict = {}
    for r in sorted(chat.format_conversations(events).collect(), key=lambda r: (r.turn, r.part)):
        got.setdefault(r.conv_id, []).extend(text for _, text in chat.read_turns(r.formatted))
    assert got == want


def test_archives_come_back_whole(spark, tmp_path):
    pages = spark.createDataFrame([(3, "http://a.example/ü\r\nx", "same"), (1, None, "same"), (2, "u", None), (4, "u", "WARC/1.1\r\n\r\n" * 9), (None, "u", "same")],
                                  "page_id long, url string, html string")
    written = warc.write_archives(pages, f"{tmp_path}/streams")
    index = warc.normalise_archives(written, f"{tmp_path}/streams", f"{tmp_path}/members")
    got = {r.page_id: r for r in warc.read_records(index, f"{tmp_path}/members").collect()}
    assert got[1].record_type == "response" and bytes(got[1].payload) == b"same"
    assert (got[3].record_type, got[3].refers_to, got[3].payload_bytes) == ("revisit", 1, 4)
    assert got[2].payload_bytes == 0 and bytes(got[4].payload) == b"WARC/1.1\r\n\r\n" * 9 and len(got) == 5


def test_empty_tables(spark, docs, tmp_path):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    items = spark.createDataFrame([], "item_id long, text string")
    assert not any(f.count() for f in (
        simhash.near_duplicates(none), simhash.keep_one_of_each(none), repeats.remove_repeats(none), packing.pack_documents(none),
        quality.score_quality(none, labels), leaks.find_leaks(none, items), leaks.find_leaks(docs, items), languages.identify_languages(none),
        language_model.score_texts(none)))
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert neighbours.near_duplicate_vectors(vectors).count() == 0
    written = warc.write_archives(pages, f"{tmp_path}/none")
    assert warc.normalise_archives(written, f"{tmp_path}/none", f"{tmp_path}/new").count() == 0
