"""Layout of rendered pages, worked out by hand, and robustness on random markup."""

import random
import time

from pyspark.sql import functions as F

from statstar.llm.html_text import extract_text, visible_text


def test_blocks_lists_and_tables():
    html = """<!DOCTYPE html><html><head><title>No</title><style>p{x:"</p>"}</style></head><body>
    <h1>Big&amp;bold</h1><p>One <b>two</b>
      three<br>four<p>five<!-- <p>no --><script>if (a<b) "</p>"</script>
    <ul><li>a<li>b<ol start=3><li>x<li>y<br>z</ol></li></ul><div>k</div><div>l</div>
    <table><caption>Cap</caption><tr><th>Name<th>N<tr><td>apples<td>12<td>!<tr><td>fig<br>tree</td><td>3</td></tr></table>
    <pre>  keep
      this</pre>end <span hidden>no</span><i style="color:red; display: none">no</i><a title="a hidden > x" href=x>link</a></body></html>"""
    assert visible_text(html) == """Big&bold

One two three
four

five

- a
- b
  3. x
  4. y
     z

k
l

Cap
Name    N
apples  12  !
fig     3
tree

  keep
      this

end link"""


def test_visible_text_inside_invisible_elements():
    assert visible_text("""<div style="visibility:hidden">no <span style="visibility: visible">yes <i style='visibility:collapse'>no</i>
        too</span> no</div><p>end</p>""") == "yes too\n\nend"
    assert visible_text('<div style="display:none">no <b style="visibility:visible">no</b></div>x') == "x"


def test_cells_that_span_columns_and_rows():
    html = """<table><tr><th rowspan=2>Region<th colspan="2">Sales<th>Note<tr><td>2023<td>2024<td>n1
        <tr><td>North<td>1<td>2<td>n2<tr><td colspan=3>no figures<td>n3</table>"""
    assert visible_text(html) == """Region  Sales       Note
        2023  2024  n1
North   1     2     n2
no figures          n3"""
    groups = "<table><tbody><tr><td rowspan=0>a<td>b<tr><td>c</tbody><tbody><tr><td>d<td>e</table>"
    assert visible_text(groups) == "a  b\n   c\nd  e"


def test_wide_cells_keep_columns_aligned():
    long = "word " * 20 + "end"
    rows = [("a", "short", "1"), ("bb", long, "2"), ("c", "longer text", "3")]
    html = "<table>" + "".join("<tr>" + "".join(f"<td>{x}" for x in row) for row in rows) + "</table>"
    assert visible_text(html) == f"a   short        1\nbb  {long}\n                 2\nc   longer text  3"


def test_padding_stays_in_proportion():
    cells = "".join(f"<td>{'x' * 60}" for _ in range(1000))
    html = f"<table><tr>{cells}" + "<tr><td colspan=999 rowspan=9>a<td>b" * 2000 + "</table>"
    text = visible_text(html)
    assert text.count("b") == 2000 and len(text) < 50 * len(html)


def test_odd_markup():
    assert visible_text(None) == visible_text("") == visible_text("<script>x") == ""
    assert visible_text("a < b & c &lt;i> </nothing> <td>x</td>") == "a < b & c <i> x"
    assert visible_text("<tr><td>x<td>y") == "xy"
    assert visible_text("<div>" * 50_000 + "deep") == "deep"
    rng = random.Random(0)
    parts = ["<p>", "</p>", "<table>", "<tr>", "<td>", "</table>", "<ul>", "<li>", "</ul>", "<div>", "</div>", "</td>", "<tbody>", "<pre>", "</pre>"]
    for _ in range(500):  # every word survives whatever the nesting
        words = [f"w{i}" for i in range(20)]
        html = "".join(w + " " + "".join(rng.choices(parts, k=rng.randint(0, 3))) for w in words)
        assert sorted(visible_text(html).split()) in (sorted(words), sorted(["-"] * html.count("<li>") + words)) or set(
            words) <= set(visible_text(html).replace("-", " ").split())


def test_formulas_and_drawings():
    assert visible_text("""<p>If <math><semantics><mrow><mi>x</mi><mo>=</mo><mfrac><mn>1</mn><mn>2</mn></mfrac></mrow>
        <annotation encoding="application/x-tex">no</annotation></semantics></math> then""") == "If x = 1 2 then"
    assert visible_text("""<svg><title>no</title><title/><defs><text>no</text></defs><desc/><g/><text x="1">10</text><text
        x="2">2<tspan>0</tspan><tspan dy="9">kg</tspan></text><metadata>no</metadata></svg>end <desc>shown</desc>""") == "10 20 kg end shown"


def test_long_quoted_values():
    value = "<i style='display: none' hidden>a > b</i> " * 500
    assert visible_text(f'<p data-x="{value}" hidden>no</p><p data-x="{value}">yes <b data-x="{value}" style="display:none">no') == "yes"
    assert visible_text("<p don't>it's</p> <a title='>here") == "it's\n\nhere"


def test_time_is_linear_in_the_page():
    for unit in ("<p>word <b>x</b>", "<li>word", "<a href='", "<tr><td>c", "<tr><td rowspan=0>c", "<td rowspan=9 colspan=1000>c", "</p", "<!-- ", '<a "', '<a x=">"', "<a x='\">"):
        begin = time.process_time()
        visible_text(unit * 20_000 + '>')
        assert time.process_time() - begin < 5, unit


def test_every_row_stays(spark):
    pages = spark.createDataFrame([(1, "<p>a"), (1, "<p>a"), (2, None), (None, "")], "page_id int, html string")
    rows = extract_text(pages.withColumn("text", F.lit("old"))).collect()
    assert sorted((str(r.page_id), r.text) for r in rows) == [("1", "a"), ("1", "a"), ("2", ""), ("None", "")]
    assert extract_text(pages.limit(0)).count() == 0
