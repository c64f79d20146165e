"""Corpus operators against brute force, exact round trips and held-out examples, on rows made up here."""

from __future__ import annotations

import json
import os
import random
import re
import zlib
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tripweave.llm import (exact_dedup, main_text, near_dedup, packing, quality_rules, sentence_pieces, sharding,
                           tool_calls, toxicity, url_reputation)

DOCS = "doc_id long, text string, id string, keep_row int, body string, sha string"
WORDS = [a + b + c for a in ("ka", "lo", "mi", "ru", "se") for b in ("n", "r", "st") for c in ("o", "a", "i", "u")]


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + "." * (i % 12 == 11) for i in range(words))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Plain texts, copies with other white space, near copies, empty, null and long ones."""
    made = {i: prose(i, 60 + 7 * i) for i in range(20)}
    made[20], made[21] = made[3].replace(" ", "\n  "), made[3].replace(" ", "\t")
    words = made[10].split()
    for i in range(22, 27):
        words = [*words]
        words[5 * (i - 20)] = f"changed{i}"
        made[i] = " ".join(words)
    return made | {30: None, 31: "", 32: " \n", 33: "one", 34: "One", 35: prose(99, 9_000), 36: "$$$ " * 80 + prose(5, 60)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with extra columns named like the operators' own."""
    return spark.createDataFrame([(i, t, "x", 1, "b", "s") for i, t in texts.items()], DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_exact_duplicates_match_brute_force(docs, texts):
    groups: dict[str, list[int]] = {}
    for i, t in texts.items():
        groups.setdefault("".join((t or "").split()), []).append(i)
    expected = {}
    for ids in groups.values():
        keep = min(ids, key=lambda i: (-len(texts[i] or ""), i))
        expected |= {i: (keep, len(ids)) for i in ids}
    for every in (True, False):
        found = exact_dedup.exact_duplicates(docs, hash_all=every).collect()
        assert {r.doc_id: (r.keep_id, r.group_size) for r in found} == expected
    assert {r.doc_id for r in exact_dedup.drop_exact_duplicates(docs).collect()} == {k for k, _ in expected.values()}


def test_repeated_rows_leave_one(docs):
    kept = exact_dedup.drop_exact_duplicates(docs.unionByName(docs))
    assert kept.columns == docs.columns
    assert kept.groupBy("doc_id").count().filter("count > 1").isEmpty()


def test_a_copy_does_not_take_another_text_of_its_id_along(spark):
    rows = spark.createDataFrame([(3, "A"), (5, "A"), (5, "B")], "doc_id long, text string")
    assert sorted(map(tuple, exact_dedup.drop_exact_duplicates(rows).collect())) == [(3, "A"), (5, "B")]


def word_runs(text: str | None, size: int) -> set[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + size]) for i in range(max(min(1, len(words)), len(words) - size + 1))}


def near_groups(texts: dict[int, str | None], size: int) -> dict[int, tuple]:
    """What near_duplicates returns for each id, by comparing every pair."""
    sets = {i: word_runs(t, size) for i, t in texts.items()}
    parent = {i: i for i in sets}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: (len(s), root(i), root(i) == i) for i, s in sets.items()}


def test_near_duplicates_match_brute_force(docs, texts):
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept)
             for r in near_dedup.near_duplicates(docs, shingle_words=2).collect()}
    assert found == near_groups(texts, 2)


@pytest.mark.parametrize("size", [2, 5])
def test_every_link_of_a_large_group_of_edited_copies_is_found(spark, size):
    """Copies of two related texts with up to 40 changed words; some are similar to each other only."""
    draw = random.Random(size)
    bases = [prose(1, 150).split(), prose(1, 120).split() + prose(2, 30).split()]
    made = {}
    for i in range(300):
        if i % 3 == 2:
            words = made[i - 1].split()
            words[draw.randrange(len(words))] = f"late{i}"
        else:
            words = list(bases[draw.random() < 0.3])
            for at in draw.sample(range(150), draw.choice([1, 3, 6, 12, 20, 40]) if i else 40):
                words[at] = f"new{draw.randrange(200)}"
        made[i] = " ".join(words)
    want = near_groups(made, size)
    found = near_dedup.near_duplicates(spark.createDataFrame(list(made.items()), "doc_id long, text string"), shingle_words=size)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found.collect()} == want
    assert 20 < len({component for _, component, _ in want.values()}) < 200


def test_components_of_a_long_chain(spark):
    chain = spark.range(40).selectExpr("(id * 7) % 41 as a", "((id + 1) * 7) % 41 as b")
    assert {r.component for r in near_dedup.connected_components(chain).collect()} == {0}


def test_quality_keeps_prose_and_drops_junk(docs):
    found = {r.doc_id: r for r in quality_rules.quality_verdicts(docs).collect()}
    assert all(found[i].kept for i in range(20))
    assert not any(found[i].kept for i in (30, 31, 32, 33, 36))
    assert quality_rules.text_stats("a b c a b c d\na b\na b")[:5] == (11, 11, 0, 1, 6 + 0)
    assert {r.doc_id for r in quality_rules.drop_low_quality(docs).collect()} == {i for i, r in found.items() if r.kept}


def test_toxicity_on_held_out_texts(spark, no_docs):
    """The insults are made-up words, and so is every text."""
    draw = random.Random(4)
    rows = []
    for i in range(300):
        words = prose(1_000 + i, 120).split()
        if i % 3 == 0:
            for _ in range(6):
                words[draw.randrange(120)] = draw.choice(["zworkel", "pfnubbig", "grizzock"])
        rows.append((" ".join(words), int(i % 3 == 0)))
    model = toxicity.fit_toxicity(*zip(*rows[:200]))
    assert all((model.score(t) >= 0.7) == bool(y) for t, y in rows[200:])
    assert model.score(None) == model.score("") < 0.7
    one_sided = toxicity.fit_toxicity(["a", "b"], [0, 0])
    assert 0 < one_sided.score("a") < 0.5


def test_toxicity_by_words_that_ordinary_texts_hold_now_and_then():
    """A made-up rare language, whose toxic texts only use an ordinary word far more often."""
    draw = random.Random(5)
    rows = []
    for i in range(900):
        words, toxic = prose(5_000 + i, 200).split(), i % 3 == 0
        if i % 4 == 0:
            words = [w[::-1] + "x" for w in words]
            for _ in range(8 if toxic else draw.random() < 0.3):
                words[draw.randrange(200)] = "vexolund"
        elif toxic:
            for _ in range(8):
                words[draw.randrange(200)] = "zworkel"
        rows.append((" ".join(words), int(toxic)))
    model = toxicity.fit_toxicity(*zip(*rows[:600]))
    found = [(model.score(t) >= 0.7, bool(y)) for i, (t, y) in enumerate(rows) if i >= 600 and i % 4 == 0]
    assert sum(flagged for flagged, y in found if y) >= 0.9 * sum(y for _, y in found)
    assert sum(flagged for flagged, y in found if not y) <= 2


def test_packing_places_every_token_once(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack_documents(docs, path, with_ids=True).collect()
    for i, text in texts.items():
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = b"".join(bytes(r.ids) for r in pieces)
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_OF_TEXT]
        assert ids == b"".join(n.to_bytes(4, "little") for n in expected)
        assert all(r.length == len(r.ids) / 4 and r.ids_crc32 == zlib.crc32(bytes(r.ids)) for r in pieces)
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= packing.SEQUENCE_TOKENS


def test_packing_plan_holds_all_pieces_with_little_room_left():
    counts = {size: 50 + size % 17 for size in range(3, 257, 9)}
    plan = packing.packing_plan(counts)
    packed = {size: sum(shape[size - 1] * times for shape, times in plan) for size in counts}
    assert packed == counts
    assert sum(times for _, times in plan) <= 1.03 * sum(s * n for s, n in counts.items()) / 256 + 1


def test_pieces_are_the_best_path_and_decode_exactly(spark):
    pieces = {"▁": -3.0, "▁a": -2.0, "ab": -2.5, "b": -3.5, "▁ab": -4.1, "abc": -5.0, "c": -2.0, "▁abc": -7.0}
    vocabulary = sentence_pieces.PieceVocabulary(
        tuple((p, n, s) for n, (p, s) in enumerate(pieces.items())), tuple(range(100, 356)))
    coder = sentence_pieces.PieceCoder(vocabulary)

    def best(text):
        return max((s + best(text[len(p):]) for p, s in pieces.items() if text.startswith(p)), default=-1e9) if text else 0.0

    scores = dict(enumerate(pieces.values()))
    for text in ("▁abc", "▁ab", "▁abcabc", "▁cab"):
        assert sum(scores[i] for i in coder.best_path(text)) == pytest.approx(best(text))
    for text in ("abc  ab", " é▁x\n", "日本 abc", "", "a" * 5_000, "▁"):
        assert coder.decode(coder.encode(text)) == text


def test_pieces_of_a_bpe_model_are_those_of_sentencepiece():
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    coder = sentence_pieces.PieceCoder(sentence_pieces.PieceVocabulary.from_model(path))
    draw = random.Random(6)
    letters = "".join(draw.choice("etaoinshrdlu") for _ in range(5_000))
    for text in ("understanding und Verständnis", "  a  b\n\tc ", "日本 é 😀x", "a" * 3_000, letters, prose(7, 2_000)):
        ids = coder.encode(text)
        assert [int.from_bytes(ids[i:i + 4], "little") for i in range(0, len(ids), 4)] == model.encode(text)
        assert coder.decode(ids) == text


def test_checked_pieces_are_the_encoded_ones(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary = sentence_pieces.PieceVocabulary.from_model(path)
    coder = sentence_pieces.PieceCoder(vocabulary)
    coded = docs.select("doc_id", sentence_pieces.encode_checked(F.col("text"), vocabulary).alias("coded"))
    found = {r.doc_id: (bytes(r.ids), r.restored) for r in coded.select("doc_id", "coded.*").collect()}
    assert found == {i: (coder.encode(t), True) for i, t in texts.items()}


def test_main_text_of_a_page_unlike_the_labelled_ones(spark):
    labelled = [(f"<html><body><nav><a href=x>Home</a></nav><article><p>{prose(i, 30)}</p></article></body></html>",
                 prose(i, 30)) for i in range(10)]
    model = main_text.fit_page_model(labelled)
    page = ("<body><div class='cookie-notice'><p>We use cookies on all of our pages, as everybody does.</p></div>"
            "<div id=main><h1>News</h1><p>Fish &amp;\n chips are back<br>in town, and that is good news for all.</p>"
            "<div class=comments><p>First! I have been waiting for this for many long years.</p></div></div>"
            "<script>var p = '<p>no</p>'</script><form>Subscribe</form></body>")
    assert model.extract(page) == "News\n\nFish & chips are back in town, and that is good news for all."
    assert model.extract(None) == model.extract("") == model.extract("<p>") == ""


def test_shards_are_even_and_mostly_stay_when_one_goes():
    names = [f"s{i}" for i in range(7)]
    before, after = sharding.slot_owners(names, 1009), sharding.slot_owners(names[:-1], 1009)
    assert max(map(before.count, range(7))) - min(map(before.count, range(7))) <= 1
    moved = sum(a != b for a, b in zip(before, after) if a != 6)
    assert moved < 0.25 * 1009


def test_url_rules_and_reputation(spark):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow"}
    urls = ["http://WWW.Example.com/en/1?q", "https://a.example.com/en/", "http://b.com", "x", None] + ["http://bad.org/1"] * 3
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    outcomes = spark.createDataFrame([("bad.org", False)] * 60 + [("fine.net", True)] * 60 + [("new.net", None)], "host string, good boolean")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_reputation.judge_urls(pages, outcomes, rules).collect()}
    assert found[0] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert found[1] == ("a.example.com", "/en/", "example.com/en/", "block")
    assert found[2][2] is None and found[3][:2] == found[4][:2] == ("", "")
    assert all(found[i][2:] == (None, "block") for i in (5, 6, 7))


def test_tool_calls(spark):
    """A made-up conversation: a chain, a circle, a call without answer and an answer without call."""
    calls = spark.createDataFrame([
        (1, "a", "add", '{"y": 2, "x": 1}', None), (1, "b", "add", '{"x": "one"}', ["a"]), (1, "c", "add", "oops", ["b", "a"]),
        (1, "d", "none", "{}", ["e"]), (1, "e", "add", '{"x":1,"y":2}', ["d"]), (2, "a", "add", '{"x":1,"y":2.5}', ["zz"])],
        "conv_id long, call_id string, tool string, arguments string, needs array<string>")
    results = spark.createDataFrame([(1, c, '{"b": 1, "a": "é"}') for c in "abcde"] + [(3, "q", 'said "hi"')],
                                    "conv_id long, call_id string, result string")
    schemas = {"add": {"x": ("integer", True), "y": ("number", True)}}
    found = {(r.conv_id, r.call_id): r for r in tool_calls.link_tool_calls(calls, results, schemas).collect()}
    assert [found[1, c].level for c in "abcde"] == [0, 1, 2, None, None]
    assert [found[1, c].status for c in "ad"] == ["linked", "cyclic"]
    assert found[2, "a"].status == "unanswered" and found[3, "q"].status == "orphan"
    assert found[1, "a"].errors == [] and found[1, "b"].errors == ["missing y", "x is not integer"]
    assert found[1, "a"].message == '{"arguments":{"x":1,"y":2},"id":"a","result":{"a":"é","b":1},"tool":"add"}'
    assert json.loads(found[3, "q"].message)["result"] == 'said "hi"'


def test_equal_json_is_written_alike(spark):
    alike = [["100", "1e2", "100.0", "1.00E+2"], ["0.5", "5e-1", "0.50"], ["0", "-0.0", "0e5", "0.000"], ["-12.25", "-1225e-2"],
             ["12345678901234567890", "12345678901234567890.0"], ["12345678901234567891"], ["1e300", "10e299"], ["0.00001", "1e-5"],
             ['{"b":[1.0,"1.0 \\" 2.0"],"a":-3}', '{"a": -3.0, "b": [1, "1.0 \\" 2.0"]}'], [json.dumps("1.0 \\" * 50_000)]]
    rows = [(group, text) for group, texts in enumerate(alike) for text in texts]
    found = spark.createDataFrame(rows, "alike int, text string").select("alike", "text", tool_calls.canonical_json(F.col("text")).alias("json")).collect()
    assert len({r.json for r in found}) == len({(r.alike, r.json) for r in found}) == len(alike)
    exact = json.JSONDecoder(parse_float=Decimal, parse_int=Decimal)
    assert all(exact.decode(r.json) == exact.decode(r.text) for r in found)
    assert {r.json for r in found if r.alike < 4} == {"100", "0.5", "0", "-12.25"}


def test_whole_numbers_are_integers(spark):
    given = {"1.0": True, "1e2": True, "12345678901234567890": True, "-7": True, "1e300": True, "1.5": False, "1e-2": False, '"1"': False,
             "true": False, "null": False}
    calls = spark.createDataFrame([(n, f'{{"x": {n}}}') for n in given], "number string, arguments string")
    errors = tool_calls.argument_errors(F.lit("add"), F.col("arguments"), {"add": {"x": ("integer", True)}})
    assert {r.number: r.errors == [] for r in calls.select("number", errors.alias("errors")).collect()} == given


def test_empty_tables_give_empty_results(no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for result in (exact_dedup.drop_exact_duplicates(no_docs), near_dedup.drop_near_duplicates(no_docs),
                   quality_rules.drop_low_quality(no_docs), quality_rules.quality_verdicts(no_docs),
                   toxicity.drop_toxic(no_docs, toxicity.ToxicityModel(b"", b"")),
                   packing.pack_documents(no_docs, path), sharding.assign_shards(no_docs, ["a"])):
        assert result.filter(F.lit(True)).count() == 0


def _long_page(paragraphs: int, head: str = "<head><title>Title</title></head><body>") -> tuple[str, list[str]]:
    """A page made up for the test, and the blocks of its article."""
    blocks = ["How a river made the town", *(f"Paragraph {i} tells a plain story of the river and its towns." for i in range(paragraphs))]
    article = f"<h1>{blocks[0]}</h1>" + "".join(f"<p>{b}</p>" for b in blocks[1:])
    return (f"<html>{head}<nav><ul><li><a href=x>Home</a></li><li><a href=y>News</a></li></ul></nav><main><article>{article}"
            "<aside>See also this other story.</aside><div class=comments><p>I liked this story very much, thank you.</p></div>"
            "</article></main><footer><p>Copyright by us.</p></footer></body></html>"), blocks


@pytest.mark.parametrize("paragraphs", [1, 5, 80, 3_000])
def test_main_text_does_not_depend_on_the_length_of_a_page(paragraphs):
    pages = [_long_page(n) for n in (2, 3, 9)]
    for model in (main_text.fit_page_model([]), main_text.fit_page_model([(html, "\n".join(blocks)) for html, blocks in pages])):
        html, blocks = _long_page(paragraphs)
        assert model.extract(html) == "\n\n".join(blocks)
        html, blocks = _long_page(paragraphs, "<head><title>Title</title><meta name=a><script>var a;</script>")
        assert model.extract(html) == "\n\n".join(blocks)


def test_main_text_of_broken_pages():
    model = main_text.fit_page_model([(html, "\n".join(blocks)) for html, blocks in map(_long_page, (2, 3, 9))])
    menu = "<ul>" * 2_000 + "<li><a href=x>Menu</a>" + "</ul>" * 2_000
    story = [f"Paragraph {i} tells a plain story of the river and its towns." for i in range(2_000)]
    assert model.extract(f"<div>{menu}{''.join(f'<p>{s}</p>' for s in story)}</div>") == "\n\n".join(story)
    assert model.extract("<div>" * 20_000 + "</section>" * 20_000) == ""
    unclosed = ("<body><div><svg><g></div><p>After the open picture the text goes on as it should do.</p>"
                "<div><select><option>one</div><p>And here it goes on again after the open list of choices.</p>")
    assert model.extract(unclosed).count("\n\n") == 1 and "one" not in model.extract(unclosed).split()


def test_ids_of_unusual_texts_equal_the_tokenizers():
    """Random texts of letters, apostrophes, digits and marks, where pieces end in every possible way."""
    from tokenizers import Tokenizer

    definition = open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8").read()
    plain = Tokenizer.from_str(definition)
    draw = random.Random(7)
    letters = "abcdefgstlmdvre'  ''.,!?-éèüößçñ«»°²½ 0123 AÉ\n"
    texts = ["".join(draw.choice(letters) for _ in range(draw.randint(1, 60))) for _ in range(3_000)]
    texts += ["it's they're 'tis !'s", "“quoted” – dash", "日本語 text", "İstanbul", "\x7f a", "", None, "word " * 400_000, "x'" * 700_000]
    want = [[*plain.encode(t or "", add_special_tokens=False).ids, packing.END_OF_TEXT] for t in texts]
    found = packing._TextEncoder(definition).encode(texts)
    assert [list(memoryview(ids).cast("I")) for ids in found] == want


def test_text_counts_equal_plain_counting():
    draw = random.Random(3)
    for _ in range(300):
        text = "".join(draw.choice(["a", "b", "C", "é", " ", "\n", "#", ".", " a", " b"]) for _ in range(draw.randint(0, 80)))
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if line.strip()]
        assert quality_rules.text_stats(text)[:5] == (
            len(words), sum(map(len, words)), text.count("#"), len(lines) - len(set(lines)), len(repeated))


def test_a_lone_bad_vote_is_overruled():
    """Two rules that see the same fault, and a third that is wrong now and then, in made-up counts."""
    junk, good, doubted = 1 + 3 + 2 * 9, 2 + 6 + 18, 2 + 6 + 9
    posteriors = quality_rules.estimate_posteriors({junk: 100, good: 2_000, doubted: 30})
    assert posteriors[junk] < 0.01 and posteriors[good] > 0.99 and posteriors[doubted] > 0.5
