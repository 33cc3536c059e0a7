"""Personal data, main text, languages and benchmark passages on small made-up rows."""

import random

import numpy as np
import pyarrow as pa

from pickpack.llm import decontamination
from pickpack.llm.decontamination import LEAST_COMMON, PASSAGE_WORDS, STEP_WORDS, find_leaks, longest_common
from pickpack.llm.languages import fit, identify
from pickpack.llm.main_text import extract_main_text
from pickpack.llm.personal_data import find_personal_data
from pickpack.llm.word_arrays import ALPHANUMERIC, find_words, slices

# All names, addresses and numbers below are made up for the tests.


def test_plain_and_disguised_personal_data(table):
    texts = {1: "Write to ann@mail.example.com now", 2: "ann (at) mail [dot] com", 3: "host 10.0.0.255, not 10.0.0.256",
             4: "4111 1111 1111 1111 and 4111 1111 1111 1112", 5: "+44 20 7946 0958", 6: None, 7: "", 8: "ann@mаil.com"}
    found = {r.doc_id: r for r in find_personal_data(table(list(texts.items()))).collect()}
    assert found[1].plain_spans == found[1].spans == "email:9:29" and found[1].text == "Write to <EMAIL> now"
    assert found[2].plain_spans == "" and found[2].spans == f"email:0:{len(texts[2])}" and found[2].text == "<EMAIL>"
    assert found[3].plain_spans == "ip:5:15" and found[4].plain_spans == "card:0:19"
    assert found[5].plain_spans == "phone:0:16"
    assert found[6].text is None and found[7].text == "" and found[6].spans == found[7].spans == ""
    assert found[8].spans == "email:0:12"


def test_each_disguise_alone_in_a_text(table):
    texts = ["ann at mail.com", "ann AT mail.com", "ann <at> mail.com", "ann { at } mail.com", "ann [@] mail.com", "ann@mail dot com",
             "ann@mail < dot > com", "ann@mail{.}com", "one point two point three point four", "one dot two dot three dot four",
             "plus four four two zero seven nine four six oh nine five eight", "1.2.3.\uff14",
             "ſix dot one dot two dot three"]
    found = {r.doc_id: r.text for r in find_personal_data(table(list(enumerate(texts)))).collect()}
    assert [found[i] for i in range(len(texts))] == ["<EMAIL>"] * 8 + ["<IP>"] * 2 + ["<PHONE>", "<IP>", "<IP>"]


def test_disguised_address_with_a_plain_part(table):
    texts = ["john (dot) smith@mail.com", "аnn@mail.com", "jоhn@mail.com", "ann@mail.cоm", "ann@mail.co [dot] uk"]
    texts += [f"Reach me at {t} now" for t in [*texts, "john.smith@mail.com"]]
    found = {r.doc_id: r for r in find_personal_data(table(list(enumerate(texts)))).collect()}
    assert [found[i].text for i in range(len(texts))] == ["<EMAIL>"] * 5 + ["Reach me at <EMAIL> now"] * 6
    assert found[0].plain_spans == "email:11:25" and found[0].spans == "email:0:25,email:11:25"
    assert found[10].spans == found[10].plain_spans == "email:12:31"


def test_article_without_its_surroundings(spark):
    article = "".join(f"<p>Sentence {i} of the article, with a comma &amp; more\n text. It goes on.</p>" for i in range(5))
    html = ("<html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav>"
            f"<article><h1>Title</h1>{article}</article><div class='comments'><p>First, a comment!</p></div>"
            "<footer>Imprint.</footer><script>var a = '<p>no</p>';</script></body></html>")
    pages = spark.createDataFrame([(1, "u", html), (2, None, None), (3, "v", ""), (4, "w", "<nav>Menu</nav>")],
                                  "page_id long, url string, html string")
    found = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert found == {1: "\n".join(["Title", *(f"Sentence {i} of the article, with a comma & more text. It goes on."
                                              for i in range(5))]), 2: "", 3: "", 4: ""}


WORDS = {"en": "the house and with this they have where which thing would", "de": "das haus und mit dieser sie haben wo welche sache",
         "ru": "дом и с этот они имеют где который вещь"}


def test_held_out_texts_and_mixed_spans(spark):
    chooser = random.Random(4)

    def text(lang):
        return " ".join(chooser.choices(WORDS[lang].split(), k=30))

    columns = "doc_id long, text string, lang string"
    rows = [(i, text(lang), lang) for i, lang in enumerate(list(WORDS) * 10)] + [(99, None, "fr"), (98, "hm", None)]
    model = fit(spark.createDataFrame(rows, columns))
    new = [(i, text(lang)) for i, lang in enumerate(WORDS)] + [(3, None), (4, "12 !"), (5, f"{text('en')} {text('de')}")]
    found = {r.doc_id: r for r in identify(spark.createDataFrame(new, "doc_id long, text string"), model, spans=True).collect()}
    assert [found[i].lang_pred for i in range(5)] == [*WORDS, "und", "und"]
    assert [s.lang for s in found[5].spans] == ["en", "de"]
    nothing = fit(spark.createDataFrame([], columns))
    assert {r.lang_pred for r in identify(spark.createDataFrame(new, "doc_id long, text string"), nothing).collect()} == {"und"}


def test_language_model_counts_every_document(spark):
    rare = [f"l{i}" for i in range(50)]
    rows = [(i, "the house", rare[i // 500] if i % 500 == 0 else "en") for i in range(25_000)]
    assert fit(spark.createDataFrame(rows, "doc_id long, text string, lang string")).languages == sorted(["en", *rare])


def test_benchmark_passages_are_found_and_others_left(spark, table):
    chooser = random.Random(5)

    def text(n):
        return [f"w{chooser.randrange(4000)}" for _ in range(n)]

    items = [text(30) for _ in range(8)]
    changed = [w for i, w in enumerate(items[1]) if i % 10]
    docs = [(i, " ".join(text(120))) for i in range(60)]
    docs += [(100, " ".join(text(70) + items[0] + text(50))), (101, " ".join(text(9) + changed + text(90))), (102, None), (103, "")]
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(8, None), (9, "")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(table(docs), benchmark).collect()} == {(100, 0), (101, 1)}
    assert find_leaks(table([]), benchmark).collect() == []
    assert find_leaks(table(docs), benchmark.limit(0)).collect() == []


def test_benchmark_passage_in_a_third_of_the_documents(spark, table):
    item = [f"item{i}" for i in range(30)]
    docs = [(i, " ".join([f"d{i}w{j}" for j in range(60)] + item * (i % 3 == 0) + [f"d{i}v{j}" for j in range(60)])) for i in range(90)]
    benchmark = spark.createDataFrame([(0, " ".join(item)), (1, "an item that no document holds")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(table(docs), benchmark).collect()} == {(i, 0) for i in range(0, 90, 3)}


def _holds(text, item):
    """Whether any passage of ``text``, with the item's length on both sides, holds enough of the item in order."""
    n, text = len(item), np.array(text)
    if longest_common(np.array(item), text) < LEAST_COMMON * n:
        return False
    starts = range(0, max(len(text) - PASSAGE_WORDS, 0) + STEP_WORDS, STEP_WORDS)
    return any(longest_common(np.array(item), text[max(s - n, 0):s + PASSAGE_WORDS + n]) >= LEAST_COMMON * n for s in starts)


def test_reworded_passages_of_many_items_as_by_brute_force(spark, table):
    chooser = random.Random(6)

    def words(n):
        return [int(3000 * chooser.random() ** 3) for _ in range(n)]  # low numbers are common words

    items = [words(chooser.randint(15, 60)) for _ in range(600)]
    docs = []
    for i in range(300):
        changed = chooser.random() / 2
        item = [words(1)[0] if chooser.random() < changed else w for w in items[2 * i]]
        docs.append(words(chooser.randint(0, 100)) + item + words(chooser.randint(0, 100)))
    expected = {(d, i) for d, text in enumerate(docs) for i, item in enumerate(items) if _holds(text, item)}
    rows = [[(i, " ".join(f"w{w}" for w in t)) for i, t in enumerate(texts)] for texts in (docs, items)]
    found = {(r.doc_id, r.item_id) for r in find_leaks(table(rows[0]), spark.createDataFrame(rows[1], "item_id long, text string")).collect()}
    # The latent search adds items that are reworded further, and nothing that isn't there.
    planted = {(i, 2 * i) for i in range(300)}
    assert expected < found and found - expected <= planted


def test_only_the_latent_search_proposes_a_reordered_item(spark, monkeypatch):
    chooser = random.Random(7)
    items = [[f"i{n}w{k}" for k in range(30)] for n in range(20)]
    # The last twelve words come first, so no more than 18 of 30 follow in order.
    text = [f"d{chooser.randrange(900)}" for _ in range(80)]
    docs = [(i, " ".join(chooser.choices(text, k=90))) for i in range(20)] + [(50, " ".join(text[:40] + items[3][18:] + items[3][:18] + text[40:]))]
    frames = [spark.createDataFrame(docs, "doc_id long, text string"),
              spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")]
    index = decontamination.build_index(*frames)

    def found():
        return [(docs[begin + leak[0]][0], leak[1]) for begin, _, data, offsets in slices(pa.array([t for _, t in docs]))
                for leak in index.leaks(find_words(data, offsets, ALPHANUMERIC))]

    assert found() == [(50, 3)]
    monkeypatch.setattr(decontamination, "LEAST_COSINE", 2)
    assert found() == []


def test_latent_space_is_fitted_on_every_passage(spark, table):
    chooser = random.Random(8)
    texts = [chooser.choices("abcdefgh", k=chooser.randint(0, 3)) for _ in range(2500)] + [chooser.choices("abcdefgh", k=k) for k in (48, 61, 200)]
    words = {w: decontamination._words([w])[0][0] for w in "abcdef"}
    vocabulary = np.sort(np.array(list(words.values())))
    weight = np.arange(1, 7, dtype=np.float32)
    expected = np.zeros((6, 6))
    for text in texts:
        for start in range(0, max(len(text) - PASSAGE_WORDS + STEP_WORDS, 1), STEP_WORDS):
            passage = [words[w] for w in text[start:start + PASSAGE_WORDS] if w in words]
            vector = weight * [passage.count(v) for v in vocabulary]
            expected += np.outer(vector, vector)
    found = decontamination.gram_product(table([(i, " ".join(t)) for i, t in enumerate(texts)]), vocabulary, weight, np.eye(6, dtype=np.float32))
    assert np.allclose(found, expected, rtol=1e-4)


def test_short_items_stand_as_they_are(spark, table):
    benchmark = spark.createDataFrame([(0, "Who wrote dark matter?"), (1, "seven green lamps"), (2, "the end")], "item_id long, text string")
    docs = [(0, "Ask: who wrote Dark Matter, and when"), (1, "who else wrote dark matter"), (2, "seven green lamps"), (3, "seven lamps green"), (4, "the end")]
    assert {(r.doc_id, r.item_id) for r in find_leaks(table(docs), benchmark).collect()} == {(0, 0), (2, 1)}
