"""Tests for main text extraction. All pages are synthetic and some are deliberately malformed."""

from itertools import product
from random import Random

import pytest

from caremart.llm import extraction
from caremart.llm.crf import EDGE, ChainModel
from caremart.llm.html_blocks import parse
from caremart.llm.html_layouts import starter_page
from caremart.operators.frames import create_dataframe
from tests.llm.texts import EDGE_CASE_TEXTS, generate_prose, with_conflicting_columns

NAV_LINKS_HTML = "<ul><li><a href='/'>Home</a><li><a href='/news'>News</a><li><a href='/shop'>Shop</a></ul>"
FIRST, SECOND, OTHER = (generate_prose(60, seed) + "." for seed in range(3))
ARTICLE_HTML = f"<h1>The title</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p>"

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><p>{OTHER}</p></header><nav>{NAV_LINKS_HTML}</nav><main>
        <article>{ARTICLE_HTML}<footer>Filed under news</footer></article>
        <section id=comments><h2>Comments</h2><article><p>{OTHER}</p></article></section></main>
        <aside><p>{OTHER}</p></aside><footer><p>{OTHER}</p></footer>""",
    "interrupted": f"""<article><header><h1>The title</h1><p class=byline>By Ada Quill</p></header>
        <p>{FIRST}</p><div class="ad-slot">{OTHER}</div><p>Short.</p><aside>{OTHER}</aside>
        <form><p>Sign up today.</p><input><button>Go</button></form><p>{SECOND}</p>
        <div class=comments><p>{OTHER}</p><p>{OTHER}</p><p>{OTHER}</p></div></article>""",
    "class names": f"""<div class="page has-sidebar"><div id=cookieNotice><p>{OTHER}</p></div>
        <div class=top-menu>{NAV_LINKS_HTML}</div><div class=post-body>{ARTICLE_HTML}</div>
        <div class=sidebar><p>{OTHER}</p></div><div id=footer>{OTHER}</div></div>""",
    "no hints": f"""<div class=a1>{NAV_LINKS_HTML}</div><div class=b2>Buy now</div>
        <div class=c3>{ARTICLE_HTML}</div>
        <div class=d4><div><b>Ada</b><p>{OTHER}</p></div></div><div>&copy; 2031 Site</div>""",
    "table in a form": f"""<form><table><tr><td colspan=2>Site name<tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}
        <tr><td>&copy; 2031 Site</table></form>""",
    "unnamed comments": f"""<nav>{NAV_LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article>
        <section><article><h4>Ada</h4><p>{OTHER}</p></article></section></main>""",
    "previews": f"""<article>{ARTICLE_HTML}</article>
        <div><article><h3><a href=/next>Next</a></h3><p>{OTHER}</p></article></div>""",
    "bare": ARTICLE_HTML,
}

# Article content that is nested deeper than the top-level paragraphs.
STRUCTURED_HTML_SAMPLES = [
    "<ul><li>Fruit<ul><li>Red apples<li>Green pears</ul><li>Bread</ul>",
    "<table><thead><tr><th>Year<th>Rain</thead><tbody><tr><td>2030<td>41 mm</tbody></table>",
    "<dl><dt>Cloud<dd>Water that floats.<dt>Rain<dd>Water that falls.</dl>",
    f"<details><summary>Our method</summary><p>{OTHER}</p></details>",
    "<figure><img src=a.png><figcaption>The river in May</figcaption></figure>",
    f"<h4>Small print</h4><p>{OTHER}</p>",
]


@pytest.fixture(scope="module")
def model(spark):
    return extraction.train(create_dataframe(spark, [], "html string, text string"))


def pages(spark, htmls):
    return create_dataframe(
        spark, enumerate(htmls), "page_id long, html string"
    ).coalesce(2)


def extract_texts(spark, model, htmls):
    return [
        row.text
        for row in extraction.extract_text(pages(spark, htmls), model).collect()
    ]


def test_viterbi_matches_brute_force():
    rng = Random(0)
    for _ in range(50):
        state_weights = {name: rng.gauss() for name in "abc"}
        model = ChainModel(
            state_weights,
            {EDGE + name: [rng.gauss() for _ in range(4)] for name in "xy"},
        )
        chain = [
            [*rng.sample("abcd", 2), EDGE + rng.choice("xy")]
            for _ in range(rng.randrange(8))
        ]
        path_scores = {
            labels: sum(
                model.scores(features)[2 * prev_label + label]
                for features, prev_label, label in zip(chain, (0, *labels), labels)
            )
            for labels in product((0, 1), repeat=len(chain))
        }
        assert tuple(model.viterbi(chain)) == max(path_scores, key=path_scores.get)


def test_crf_learns_label_transitions():
    def build_chain(label, length):
        return [
            [f"start{label}", EDGE + "first"],
            *[["same", EDGE + "next"]] * (length - 1),
        ]

    cases = list(product((0, 1), range(1, 9)))
    model = ChainModel.fit(
        [build_chain(*case) for case in cases],
        [[label] * length for label, length in cases],
    )
    assert [model.viterbi(build_chain(label, 12)) for label in (0, 1)] == [
        [0] * 12,
        [1] * 12,
    ]


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p>a <b>b</b>c&amp;&#233;&nbsp;&lt;i&gt;\n\td<p>e<br>f<br> <br>g",
            ["a bc&é <i> d", "e f", "g"],
        ),
        (
            "<title>t</title><script>x='</p><p>'</script><style>p{}</style><!-- <p>c -->a",
            ["a"],
        ),
        (
            "<div>a<p>b</div>c</span></p><p hidden>d</p><i style='display: none'>e</i>",
            ["a", "b", "c"],
        ),
        (
            "<ul><li>a<ul><li>b</ul><li>c</ul><select><option>d</select>1 < 2",
            ["a", "b", "c", "1 < 2"],
        ),
        ("<![bad[ x ]]><p><b>a<br><p>b<a href=", ["a", "b"]),
    ],
)
def test_block_parsing_follows_browser_rules(html, blocks):
    assert [block.text for block in parse(html)[0]] == blocks


def test_extracts_only_article_text_from_handwritten_layouts(spark, model):
    texts = dict(zip(LAYOUTS, extract_texts(spark, model, LAYOUTS.values())))
    assert texts == dict.fromkeys(
        LAYOUTS, f"The title\n\n{FIRST}\n\nShort.\n\n{SECOND}"
    )


@pytest.mark.parametrize("frame", ["<article>{}</article>", "<div class=c3>{}</div>"])
def test_preserves_structured_article_content(spark, model, frame):
    articles = [
        f"<h1>The title</h1><p>{FIRST}</p>{snippet}<p>{SECOND}</p>"
        for snippet in STRUCTURED_HTML_SAMPLES
    ]
    htmls = [
        f"<div>{NAV_LINKS_HTML}</div>{frame.format(article)}<div>&copy; Site</div>"
        for article in articles
    ]
    expected = [
        "\n\n".join(block.text for block in parse(article)[0]) for article in articles
    ]
    assert extract_texts(spark, model, htmls) == expected


@pytest.mark.parametrize(
    ("start_tag", "region"),
    [
        ("<ol class=commentlist>", "comments"),
        ("<div id=comentarios>", "comments"),
        ("<div class=topnavbox>", "menu"),
        ("<div aria-label='Advertisement'>", "advert"),
        ("<div itemprop=articleBody>", "article"),
        ("<article class='post author-ada'>", "article"),
        ("<div class='commentary address'>", None),
        ("<div aria-label='Why we search the sky'>", None),
    ],
)
def test_infers_element_region_from_tag_and_attributes(start_tag, region):
    (block,), _ = parse(f"{start_tag}text")
    assert block.element.region == region


def test_model_generalises_to_unseen_starter_pages(spark, model):
    htmls, texts = zip(*map(starter_page, range(5000, 5200)))
    expected, actual = (
        set("\n\n".join(page_texts).split("\n\n"))
        for page_texts in (texts, extract_texts(spark, model, htmls))
    )
    assert len(expected & actual) / len(expected | actual) > 0.96


def test_model_learns_new_layout_from_custom_labels(spark):
    def build_example(n):
        return (
            f"<div>{generate_prose(50, n)}</div><footer><address>Text {n}</address></footer>",
            f"Text {n}",
        )

    labelled_df = create_dataframe(
        spark,
        [*map(build_example, range(40)), (None, "x"), ("x", None)],
        "html string, text string",
    )
    model = extraction.train(labelled_df, starter_pages=20)
    assert extract_texts(spark, model, [build_example(99)[0]]) == ["Text 99"]


def test_label_by_markup_requires_explicit_markup(spark):
    htmls = [LAYOUTS["semantic"], LAYOUTS["no hints"], None]
    labels = {
        row.html: row.text
        for row in extraction.label_by_markup(pages(spark, htmls)).collect()
    }
    assert labels == {
        htmls[0]: f"The title\n\n{FIRST}\n\nShort.\n\n{SECOND}",
        htmls[1]: None,
        "": None,
    }


def test_handles_edge_case_long_nested_and_duplicate_pages(spark, model):
    paragraphs = [generate_prose(20, n) for n in range(5000)]
    long_html = "<article><p>" + "<p>".join(paragraphs)
    nested_html = "<div>" * 20_000 + "<article>" + "<b>" * 20_000 + FIRST
    pages_df = with_conflicting_columns(
        pages(
            spark,
            [long_html, long_html, nested_html, "<html></html>", *EDGE_CASE_TEXTS],
        ),
        "text",
        "n_chars",
    )
    results = extraction.extract_text(pages_df, model).collect()
    assert [row.text for row in results[:7]] == ["\n\n".join(paragraphs)] * 2 + [
        FIRST
    ] + [""] * 4
    assert all(row.n_chars == len(row.text) and row.row == "clash" for row in results)
    assert extract_texts(spark, model, []) == []
