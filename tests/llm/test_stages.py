"""Filters that take and return whole tables, with extra columns named like their own."""

from papyra.llm import decontaminate, languages, quality, templates

TEXT = " ".join(f"word{i}" for i in range(60))


def test_filters_keep_columns_named_like_their_own(spark):
    docs = spark.createDataFrame([(1, TEXT, "x", "y"), (2, None, "x", "y"), (3, "", "x", "y")], "doc_id long, text string, score string, clean string")
    assert quality.good_documents(docs, quality.AdditiveModel(), least=0).collect() == docs.collect()
    bench = spark.createDataFrame([(1, TEXT)], "item_id long, text string")
    assert [r.doc_id for r in decontaminate.without_passages(docs, bench).collect()] == [2, 3]
    assert decontaminate.without_passages(docs, bench.limit(0)).collect() == docs.collect()


def test_lines_shared_across_the_benchmark_remove_no_documents(spark, monkeypatch):
    # items and documents made up for the test; small blocks, so that no block holds ten of the items
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", 500)
    line = "Read the passage below and choose the best answer to the question that follows."
    own = [" ".join(f"{w}{i * 7 % 13}{w}" for w in ("river", "stone", "cloud", "grain", "metal", "paper", "glass", "honey", "amber")) for i in range(12)]
    bench = spark.createDataFrame([(i, f"{line} {text}") for i, text in enumerate(own)], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"My teacher wrote: {line} Then we went home."), (2, f"They say {own[5]} and more")], "doc_id long, text string")
    assert [r.doc_id for r in decontaminate.without_passages(docs, bench).collect()] == [1]


def test_emoji_are_no_letters():
    assert languages.letter_profiles(["🙂🙂 12", "𝐀", "𐐀", "é", None])[1].tolist() == [False, True, True, True, False]


def test_empty_and_custom_elements_hide_no_text():
    # a page made up for the test
    page = ("<body><title-bar>Top</title-bar><article><h1>Name</h1><svg/><p>One</p><svg class='a>b' width=3 /><p>Two</p><svg-icon></svg-icon><p>Three</p>"
            "<select-box></select-box><p>Four</p><svg><text>drawn</text></svg><p>Five</p></article></body>")
    assert templates.main_text(page, None, set()).split("\n") == ["Name", "One", "Two", "Three", "Four", "Five"]


def test_headings_that_articles_share_stay(spark):
    # pages made up for the test
    body = lambda i: f"<h2>Abstract</h2><p>Article {i} says this first.</p><h2 class=x>References</h2><p>Sources of article {i} are listed.</p>"
    pages = spark.createDataFrame([(i, f"https://a.example/{i}", f"<body><article>{body(i)}</article></body>") for i in range(5)], "page_id long, url string, html string")
    assert all(r.text.split("\n")[::2] == ["Abstract", "References"] for r in templates.extract_text(pages).collect())
