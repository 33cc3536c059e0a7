"""Article texts of made-up pages: common layouts, and random pages against a plain version of the scoring."""

import random
import re
import time

import pytest

from pickpack.llm.main_text import THRESHOLD, content, page_main_text

ARTICLE = "<h1>Title</h1><p>One, two. Three.</p><p>More text <b>here</b>, yes.<br>Next.</p><ul><li>A<li>B</ul><p>And &amp; the end.</p>"
TEXT = "Title\nOne, two. Three.\nMore text here, yes. Next.\nA\nB\nAnd & the end."
MENU = "<ul><li><a href=/>Home</a><li><a href=/x>News</a></ul>"


@pytest.mark.parametrize("around", [
    "style='overflow:hidden'", "class=overflow-hidden", 'aria-hidden="false"', 'class="content has-sidebar"', 'class="post no-comments"',
    'class="page"" id=x', "class=sidebar-left", "id=site-header"])
@pytest.mark.parametrize("tag", ["div", "section", "form"])
def test_layout_names_do_not_hide_the_article(around, tag):
    page = (f"<body><nav>{MENU}</nav><{tag} {around}>{ARTICLE}</{tag}><div class=comments><p>First! Great, really. Thanks.</p></div>"
            "<div class='cookie-banner'>We use cookies, sorry.</div><footer>Imprint, phone.</footer></body>")
    assert content(page) == TEXT


def test_everything_else_stays():
    long = "Long text, here. " * 50
    assert content(f"<section><p>{long}</p></section><section><h2>Short</h2><p>Brief.</p></section>") == f"{long.strip()}\nShort\nBrief."
    assert content(f"<div><div>{MENU}</div><div>{ARTICLE}</div></div>") == TEXT
    assert content(f"<article><header class=top><h1>Head</h1><p>By Ann, today.</p></header>{ARTICLE}</article>") == f"Head\n{TEXT}"
    assert content("<table><tr><td>One, a.<td>Two.<tr><td>Three.</table>") == "One, a.\nTwo.\nThree."
    assert content("<p hidden>No, no.</p><p style='display: none'>No, no.</p><p>Yes, yes.</p>") == "Yes, yes."


def test_pages_without_an_article(spark, tmp_path):
    html = ["", None, f"<nav>{MENU}</nav>", "<!-- <p>x</p>", "plain text, no tags", "<p", "<div class=comments><p>Nice, yes. So.</p></div>"]
    texts = ["", "", "", "", "plain text, no tags", "<p", ""]
    table = spark.createDataFrame([(i, "u", h, "x") for i, h in enumerate(html)] + [(0, "u", "", "x")], "page_id long, url string, html string, text string")
    table.write.parquet(f"{tmp_path}/pages.parquet")
    assert sorted(tuple(r) for r in page_main_text(spark, str(tmp_path)).collect()) == sorted([*((i, "u", t, len(t)) for i, t in enumerate(texts)), (0, "u", "", 0)])
    table.limit(0).write.parquet(f"{tmp_path}/none/pages.parquet")
    assert page_main_text(spark, f"{tmp_path}/none").collect() == []


@pytest.mark.parametrize("piece", ["<div>", "<div>x. ", "<b>", "<p>x<b>", "<li>a", "<p><div>x", "<table><td>a", "<a ", '<a x="', "<form>x. "])
def test_time_grows_with_the_page(piece):
    def seconds(n):
        start = time.process_time()
        content(piece * n)
        return time.process_time() - start

    assert seconds(100_000) < 40 * max(seconds(10_000), 0.02)


def plain(tree):
    """Kept texts of a tree of (tag, children), whose leaves are (text, is a link); every figure is worked out anew for each block."""
    blocks = []

    def walk(node, path, above):
        tag, inside = node
        if isinstance(inside, bool):
            blocks.append((path, above, tag, inside))
        else:
            for i, child in enumerate(inside):
                walk(child, (*path, tag), (*above, (above, i)))

    walk(tree, (), ())
    free = [0 if link else len(text) for _, _, text, link in blocks]

    def ratio(i):
        same = [k for k, b in enumerate(blocks) if b[0] == blocks[i][0]]
        signs = sum(blocks[k][2].count(".") for k in same)
        return sum(free[k] for k in same) / len(same) * (1 + signs / len(same))

    def score(path):
        near = [[ratio(k) for k in range(max(0, i - 1), min(len(blocks), i + 2))] for i, b in enumerate(blocks) if b[0] == path]
        return sum(sum(n) / len(n) for n in near) / len(near)

    scores = [score(b[0]) for b in blocks]
    mean = sum(s * n for s, n in zip(scores, free)) / max(1, sum(free))
    good = [s > 0 and s >= THRESHOLD * mean and n > 0 for s, n in zip(scores, free)]

    def stays(i):
        # Up from the block, as long as the element above holds no content; the last level is the text itself.
        levels = [blocks[i][1][:n] for n in range(len(blocks[i][1]))]
        for level in levels:
            inside = [k for k, b in enumerate(blocks) if b[1][:len(level)] == level]
            if not any(good[k] for k in inside):
                return 2 * sum(len(blocks[k][2]) for k in inside if blocks[k][3]) < sum(len(blocks[k][2]) for k in inside)
        return True

    return "\n".join(b[2] for i, b in enumerate(blocks) if stays(i))


def test_random_pages():
    rng = random.Random(12)

    def grow(depth):
        if depth == 4 or rng.random() < 0.2:
            words = " ".join("x" * rng.randrange(1, 9) for _ in range(rng.choice([1, 3, 40])))
            return ("section", [(words + "." * rng.randrange(2), rng.random() < 0.5)])
        return (rng.choice(["div", "section"]), [grow(depth + 1) for _ in range(rng.randrange(1, 5))])

    def html(node):
        tag, inside = node
        if isinstance(inside, bool):
            return f"<a>{tag}</a>" if inside else tag
        return f"<{tag}>{''.join(map(html, inside))}</{tag}>"

    dropped = 0
    for _ in range(150):
        tree = ("body", [grow(0) for _ in range(3)])
        want = plain(tree)
        assert content(html(tree)) == want
        dropped += len(want.split()) < len(re.findall("x+", html(tree)))
    assert dropped > 20
