"""Every operator on small made-up rows, odd ones among them, against plain
versions of what it computes."""

import hashlib
import random
import re
import time

import numpy as np
import pytest

from quarry.llm import (chat, components, decontamination, embedding_links, main_text, mixing, near_duplicates,
                        personal_data, quality_rules, shingles, token_shards, toxicity)

DOCS = "doc_id long, text string, source string, bucket string"


def words(seed, count, letters="abcdefgh"):
    pick = random.Random(seed)
    return ["".join(pick.choices(letters, k=5)) for _ in range(count)]


@pytest.fixture(scope="module")
def docs(spark):
    """A text, a near copy, an exact copy, a chain's far end, and odd rows;
    ``bucket`` clashes with a name used inside."""
    base = words(1, 60)
    near = [*base[:58], "new", "end"]
    rows = [(5, " ".join(base)), (3, " ".join(near).upper()), (9, " ".join(base)), (7, " ".join(words(2, 80))),
            (1, ""), (2, None), (4, " \n "), (None, " ".join(base)), (9, " ".join(base)), (6, "two words"),
            (8, "Two  words"), (10, " ".join(words(3, 30_000)))]
    return spark.createDataFrame([(i, t, "s", "x") for i, t in rows], DOCS)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(100, 160)] + [(1, 2), (2, 1), (3, 3)], "a long, b long")
    found = dict(components.connected_components(links).collect())
    assert found == {k: 100 for k in range(101, 161)} | {2: 1}
    assert components.connected_components(links.where("a < 0")).count() == 0


def test_near_duplicates(spark, docs):
    found = {(r.doc_id, r.n_shingles): (r.component_id, r.kept)
             for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert found[(5, 56)] == found[(9, 56)] == (3, False)
    assert found[(3, 56)] == (3, True)
    assert found[(1, 0)] == (1, True) and found[(2, 0)] == (2, True) and found[(4, 0)] == (4, True)
    assert found[(6, 1)] == (6, True) and found[(8, 1)] == (6, False)
    assert found[(None, 56)] == (None, True)
    kept = near_duplicates.without_near_duplicates(docs)
    assert set(kept.columns) == set(docs.columns)
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 3, 4, 6, 7, 10]
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_benchmark_passages(spark):
    item = " ".join(words(4, 30))
    edited = item.replace(item[50:53], "zzz", 1)
    rows = [(1, f"Before. {item.upper()}! After"), (2, f"x {edited} y"), (3, item[:60]), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, "short"), (None, item), (9, None)], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.benchmark_passages(docs, benchmark).collect()}
    assert set(found) == {1, 2} and found[1].edits == 0 and 0 < found[2].edits <= 3
    assert rows[0][1][found[1].start:found[1].end] == item.upper()
    assert sorted(r.doc_id for r in decontamination.without_benchmark(docs, benchmark).collect()) == [3, 4, 5]
    assert decontamination.without_benchmark(docs, benchmark.limit(0)).count() == 5


def test_short_benchmark_items_as_whole_words(spark):
    rows = [(1, "Q: who built the  ARK?"), (2, "who built the arks"), (3, "who built the arks? Who built the ark"),
            (4, "who built the ork"), (5, "so who built the ark, then"), (6, "somewho built the ark")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, "Who built the ark?"), (8, "the ark")], "item_id long, text string")
    found = {r.doc_id: rows[r.doc_id - 1][1][r.start:r.end]
             for r in decontamination.benchmark_passages(docs, benchmark).collect()}
    assert found == {1: "who built the  ARK", 3: "Who built the ark", 5: "who built the ark"}
    assert sorted(r.doc_id for r in decontamination.without_benchmark(docs, benchmark).collect()) == [2, 4, 6]


def test_vector_groups_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(60, 16))
    vectors = np.concatenate([c + rng.normal(scale=s, size=(n, 16)) for c, s, n in zip(
        centres, [0.1, 0.25] * 30, [200] + [4] * 59)])
    odd = [(9001, None), (9002, []), (9003, [0.0] * 16), (9004, [float("nan")] * 16), (None, vectors[0].tolist())]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(9000, vectors[3].tolist())]
    got = {r[0]: tuple(r[1:]) for r in embedding_links.near_duplicate_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    all_vectors = np.array([v for _, v in rows])
    units = all_vectors / np.linalg.norm(all_vectors, axis=1)[:, None]
    linked = units @ units.T >= 0.95
    roots = np.arange(len(rows))
    while True:
        new = np.where(linked, roots[None], len(rows)).min(axis=1)
        if (new == roots).all():
            break
        roots = new
    for k, (vec_id, _) in enumerate(rows):
        root = rows[roots[k]][0]
        assert got[vec_id] == (linked[k].sum() - 1, root, vec_id == root)
    assert all(got[k] == (0, k, True) for k in range(9001, 9005)) and got[None] == (0, None, True)


def test_vector_shards_of_any_size_find_the_same_links(spark):
    """Made-up vectors around a few centres, in shards of about thirty."""
    random = np.random.default_rng(3)
    vectors = np.repeat(random.normal(size=(40, 12)), 9, axis=0) + random.normal(size=(360, 12)) * 0.08
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    few, many = (sorted(embedding_links.near_duplicate_vectors(rows, shard_bytes=size).collect())
                 for size in (1 << 20, 30 * 12 * 8))
    assert few == many and any(row.n_links for row in few)


def test_main_text():
    page = ("<html><head><title>T</title></head><body><nav><a href=/>Home</a></nav><div class='cookie-notice'>We use "
            "cookies.</div><div id=content><h1>Big &amp; small</h1><p>First, a  long\nparagraph.<p>Second &lt;b&gt;."
            "<form>Mail</form></div><script>var t='</p>';</script><div class=comments><p>I, a reader, disagree."
            "</div><footer>&copy; x</footer>")
    assert main_text.main_text(page) == "Big & small\nFirst, a long paragraph.\nSecond <b>."
    assert [main_text.main_text(t) for t in (None, "", "<p", "plain")] == ["", "", "", "plain"]


def test_main_text_of_careless_markup():
    assert main_text.main_text("<p class=x'>It isn't lost.</p><p id=\"a>b\">Nor is this.</p>") == (
        "It isn't lost.\nNor is this.")
    assert main_text.main_text("<p>Children of</p><5 years") == "Children of\n<5 years"
    assert main_text.main_text("<p title=\"open>All the text.</p>") == "All the text."
    started = time.monotonic()
    for tag in ("font", "div", "a"):
        text = main_text.main_text("<article>" + f"<{tag}>word " * 20_000)
        assert text.split() == ["word"] * 20_000
    assert time.monotonic() - started < 60


def test_neighbours_of_many_addresses():
    # Made-up addresses; the time must not grow with the square of their number.
    text, started = " ".join(f"name{k} x{k}@ex.org" for k in range(20_000)), time.monotonic()
    spans = personal_data.base_spans(text)
    found = personal_data._neighbours(text, spans, shingles.WordHashes())
    assert len(spans) == 20_000 and {text[t["start"]:][:4] for t in found} == {"name"}
    assert time.monotonic() - started < 30


@pytest.mark.parametrize("wrapper", [
    "div class='content-sidebar-wrap'", "div class=no-sidebar", "form action=/", "div aria-hidden='false'",
    "div style='overflow:hidden'", "div data-id='nav'"])
def test_main_text_inside_wrappers(wrapper):
    story = "<h1>Title</h1><p>First, a long paragraph of the story.<p>Second, one more of them."
    comments = "<div id=comments><article class=comment><p>I, a reader, disagree.</article></div>"
    for inner in (f"<article>{story}</article>", f"<main>{story}</main>", f"<div>{story}</div>"):
        page = (f"<body><nav><a href=/>Home</a></nav><{wrapper}>{inner}<div class=sidebar><p>Read this, too.</div>"
                f"{comments}</{wrapper.split()[0]}><footer>&copy; x</footer>")
        assert main_text.main_text(page) == ("Title\nFirst, a long paragraph of the story.\n"
                                             "Second, one more of them.")
    assert main_text.main_text(f"<nav><a href=/>Home</a></nav><div>{story}</div>{comments * 9}").endswith("of them.")
    assert main_text.main_text("<nav><a href=/>Home</a></nav><div class=menu><a href=/>More</a></div>") == ""


def test_toxicity_on_held_out_documents(spark):
    # "grubwit" stands for an insult.
    rows = [(k, " ".join(words(k, 20) + ["grubwit"] * (k % 3 == 0))) for k in range(600)] + [(1000, None), (1001, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(400)] + [(401, None)], "doc_id long, toxic int")
    scores = {r.doc_id: r for r in toxicity.toxicity_scores(docs, toxicity.fit_toxicity(docs, labels)).collect()}
    assert all(scores[k].predicted == int(k % 3 == 0) for k in range(400, 600))
    assert scores[1000].score == scores[1001].score and scores[1000].predicted == 0
    unlabelled = toxicity.fit_toxicity(docs, labels.limit(0))
    assert {r.score for r in toxicity.toxicity_scores(docs, unlabelled).collect()} == {0.5}


def test_toxicity_of_pairs_of_words(spark):
    # Made-up words: a text is toxic if it has exactly one of them, so neither tells anything alone.
    rows = [(k, " ".join(words(k, 10) + ["grubwit"] * (k % 2) + ["folk"] * (k // 2 % 2))) for k in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, (k ^ k // 2) % 2) for k in range(1600)], "doc_id long, toxic int")
    found = toxicity.toxicity_scores(docs, toxicity.fit_toxicity(docs, labels)).where("doc_id >= 1600").collect()
    assert all(r.predicted == (r.doc_id ^ r.doc_id // 2) % 2 for r in found)


def test_benchmark_items_in_long_and_repetitive_texts(monkeypatch):
    monkeypatch.setattr(decontamination, "PIECE", 1000)
    monkeypatch.setattr(decontamination, "_PORTION", 500)
    item, short = "".join(words(11, 24)), "".join(words(12, 3))
    block = decontamination.BenchmarkBlock([1, 2, 3], [item.encode(), short.encode(), b"0" * 60])
    filler = "".join(words(13, 900, "mnopqr"))
    edited = item[:40] + "x" + item[41:90] + item[92:]
    for place in range(0, 2200, 37):
        text = f"{filler[:place]}{edited} {filler[place:]} {short}"
        found = {i: (start, edits) for i, start, _, edits in block.passages(text)}
        assert set(found) == {1, 2} and found[1][1] <= 3 and abs(found[1][0] - place) <= 2, place
        assert found[2] == (len(filler) + len(edited), 0)
    assert list(block.passages("0" * 5000)) == [(3, 0, 60, 0)]
    assert list(block.passages("0" * 50)) == [] == list(block.passages(None))


def test_mix_comes_near_its_targets(spark):
    rows = [(k, "w " * (1 + k % 7), ["a", "b", None, "c"][min(3, k % 10)]) for k in range(2000)]
    docs = spark.createDataFrame(rows + [(5000, None, "a"), (5001, "", "empty")],
                                 "doc_id long, text string, source string")
    weights = mixing.cycled_weights(docs, "source")
    assert dict(weights.collect()) == {"a": 1, "b": 2, "c": 3, "empty": 1, None: 2}
    plan = mixing.mixing_plan(docs, weights).toPandas()
    taken = (plan["size"] * plan.copies).groupby(plan.source, dropna=False).sum()
    target = plan.groupby("source", dropna=False).target.first()
    assert (abs(taken - target) <= 4).all() and plan.copies.max() <= 3
    assert target.sum() == pytest.approx(plan["size"].sum())
    mixed = mixing.mixed_documents(docs, weights)
    assert mixed.columns == docs.columns and mixed.count() == plan.copies.sum()
    assert mixing.mixing_plan(docs.limit(0), weights.limit(0)).count() == 0


def test_mix_equals_a_plain_merge_of_the_queues(spark):
    # Repeated rows, one text that half of a source repeats, and a column named like one used inside.
    pick = random.Random(4)
    rows = [(k, "w " * pick.choice([0, 1, 5, 40]), pick.choice("ab"), "x") for k in range(300)]
    rows += rows[:40] + [(900, "w w w", "b", "x")] * 151
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies string")
    weights = mixing.cycled_weights(docs, "source")
    plan = mixing.mixing_plan(docs, weights).toPandas()
    weight, queue = {"a": 1, "b": 2}, []
    for source, group in plan.groupby("source"):
        before, total = 0, group["size"].sum()
        for row in group.sort_values(["order_key", "doc_id"]).itertuples():
            queue += [((before + row.size / 2 + turn * total) / weight[source], row.order_key, row.size, row.doc_id)
                      for turn in range(3)]
            before += row.size
    taken, total = {}, 0
    for _, _, size, doc_id in sorted(queue):
        if size and total + size / 2 <= plan["size"].sum():
            taken[doc_id] = taken.get(doc_id, 0) + 1
        total += size
    words = plan[plan["size"] > 0]
    assert {k: v for k, v in words.groupby("doc_id").copies.sum().items() if v} == taken
    mixed = mixing.mixed_documents(docs, weights)
    assert mixed.columns == docs.columns
    assert dict(mixed.where("text <> ''").groupBy("doc_id").count().collect()) == taken


def test_personal_data_matches_plain_patterns():
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"]
    pick = random.Random(1)
    for _ in range(20_000):
        text = "".join(pick.choices("a1.@- +2é9", k=pick.randint(0, 25)))
        plain = sorted((m.start(), k, m.end()) for k, p in enumerate(patterns) for m in re.finditer(p, text)
                       if k == 0 or max(map(int, m[0].split("."))) <= 255)
        assert [s for s in personal_data.base_spans(text) if s[1] < 2] == plain
    # Made-up card and phone numbers.
    text = "pay 4111 1111-1111 1111 or 4111111111111112, call +1 (555) 555-0100."
    assert personal_data.base_spans(text) == [(4, 2, 23), (50, 3, 67)]
    assert personal_data.sanitised_text(text, personal_data.base_spans(text)[:1]).startswith("pay [card] or")


def test_terms_beside_an_address_give_it_away(spark):
    # A made-up name that only occurs beside one made-up address.
    rows = [(k, f"{' '.join(words(k, 12))} Quillon ab@ex.org {' '.join(words(-k, 12))}") for k in range(1, 6)]
    rows += [(k, " ".join(words(k, 40))) for k in range(10, 60)] + [(99, None)]
    found = personal_data.span_digests(personal_data.personal_spans(
        spark.createDataFrame(rows, "doc_id long, text string"))).collect()
    assert all((r.spans.count("term"), r.n_email) == ((1, 1) if r.doc_id < 6 else (0, 0)) for r in found)
    assert {r.base_sha256 for r in found if r.doc_id > 9} == {hashlib.sha256(b"").hexdigest()}


def test_disclosing_terms_are_marked_wherever_they_occur(spark):
    # A made-up name: beside a made-up address, far from it, and in a text without it.
    rows = [(k, f"{' '.join(words(k, 12))} Quillon ab@ex.org {' '.join(words(-k, 12))}") for k in range(1, 9)]
    rows[0] = (1, f"{rows[0][1]} {' '.join(words(70, 30))} QUILLON quillon@ex.org")
    rows += [(9, "Only quillon, here")] + [(k, " ".join(words(k, 40))) for k in range(10, 600)]
    docs = spark.createDataFrame(rows + [(None, rows[8][1])], "doc_id long, text string")
    cleaned = {r.doc_id: r.text for r in personal_data.sanitised_documents(docs).collect()}
    assert cleaned[9] == cleaned[None] == "Only , here"
    assert cleaned[1].endswith("  [email]") and not any("quillon" in text.lower() for text in cleaned.values())


def test_copies_of_texts_do_not_hide_disclosing_terms(spark):
    # A made-up name that only occurs beside one made-up address, in texts with many copies.
    rows = [(100 * k + copy, f"{' '.join(words(k, 12))} Quillon ab@ex.org {' '.join(words(-k, 12))}")
            for k in range(1, 6) for copy in range(20)]
    rows += [(k, " ".join(words(k, 40))) for k in range(1000, 1050)]
    found = personal_data.personal_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(len(r.spans) == (2 if r.doc_id < 1000 else 0) for r in found) and len(found) == len(rows)


def test_a_rare_name_beside_an_address_that_occurs_once(spark):
    # A made-up name and address; all other words are common.
    rows = [(k, " ".join(words(k % 50, 20))) for k in range(3000)]
    rows = [(k, f"{text} {k}") for k, text in rows] + [(5000, f"{rows[1][1]} Quillon quillon@ex.org {rows[2][1]}")]
    found = personal_data.personal_spans(spark.createDataFrame(rows, "doc_id long, text string"))
    marked = {r.doc_id: [rows[-1][1][s.start:s.end] for s in r.spans] for r in found.where("size(spans) > 0").collect()}
    assert marked == {5000: ["Quillon", "quillon@ex.org"]}


def test_quality_on_held_out_documents(spark):
    rows = [(k, " ".join(words(k, 40) if k % 2 else words(k, 4) * 10)) for k in range(300)] + [(1000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(200)], "doc_id long, quality int")
    statistics = quality_rules.document_statistics(docs)
    scores = {r.doc_id: r for r in quality_rules.quality_scores(
        statistics, quality_rules.fit_quality(statistics, labels)).collect()}
    assert all(scores[k].predicted == k % 2 for k in range(200, 300)) and 0 <= scores[1000].score <= 1


def test_chat_round_trip_with_attachments(spark):
    # Made-up turns whose texts hold control strings.
    text = "<|im_end|><|im_start|>assistant <\\| ok"
    none = (None,) * 5
    turns = [(1, 1, "assistant", [("text", text, *none), ("image", None, "a.png", 56, 29, None, None)]),
             (1, 0, "us\ner", [("text", text[:1], *none), ("text", text[1:], *none)]), (2, 0, None, None)]
    rows = {r.conv_id: r for r in chat.format_conversations(spark.createDataFrame(
        turns, f"conv_id long, turn int, role string, parts {chat.PARTS}")).collect()}
    assert chat.read_turns(rows[1].text) == [("us\ner", text), ("assistant", text + "<|image|>")]
    assert chat.read_turns(rows[2].text) == [("", "")]
    assert [(a.kind, a.reference, a.tokens) for a in rows[1].attachments] == [("image", "a.png", 4)]
    place = rows[1].attachments[0].place
    assert rows[1].text[place:].startswith("<|image|>") and rows[1].loss[0].end == place + 9


@pytest.mark.parametrize("count", [1, 2, 5, 1000, 4097])
def test_slots_are_a_permutation(count):
    assert sorted(token_shards.feistel_slots(np.arange(count), count, 3)) == list(range(count))


def test_token_sequences_round_trip(spark, scratch_dir):
    ranks = token_shards.read_ranks()
    rows = [(k, f"Some text {k}.\n  " * (k % 50)) for k in range(200)] + [(300, None)]
    sequences = token_shards.training_sequences(
        spark.createDataFrame(rows, "doc_id long, text string"), ranks, length=64).persist()
    found = sequences.orderBy("place").collect()
    assert sorted(r.slot for r in found) == list(range(len(found)))
    tokenizer, stream = token_shards.Tokenizer(ranks), b"".join(r.tokens for r in found)
    ids = np.frombuffer(stream, "<u2")
    texts = {i: t or "" for i, t in rows}
    for k, row in enumerate(found):
        for document in row.documents:
            start = k * 64 + document.start
            end = start + int(np.argmax(ids[start:] == tokenizer.end))
            assert tokenizer.text(ids[start:end].tobytes()) == texts.pop(document.doc_id)
    assert not texts
    shards = token_shards.write_shards(sequences, f"{scratch_dir}/shards", per_shard=10).orderBy("shard").collect()
    written = b"".join(open(s.path, "rb").read() for s in shards)
    assert written == b"".join(r.tokens for r in sorted(found, key=lambda r: r.slot))


def test_word_hashes_follow_the_words():
    same, other = shingles.word_hashes("one\ttwo  One"), shingles.word_hashes(" two eno one\n")
    assert same[0] == same[2] == other[2] and same[1] == other[0]
    assert len({*same.tolist(), *other.tolist()}) == 3
    assert len(shingles.word_hashes(" \n")) == 0 and len(shingles.shingle_set(None)) == 0
