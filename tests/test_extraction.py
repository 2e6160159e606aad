"""Extraction from landed raw data: JSON bodies, tooltips, pages and badge HTML, all made up for the tests."""

from datetime import datetime
from decimal import Decimal
from storepulse.operators.markup import discover_arrays, page_badges

KEY = ("Loja A", datetime(2027, 1, 3, 22))


def test_discovery_of_sales_arrays():
    assert discover_arrays('{"x":[{"n":"Site","q":2,"v":100},{"n":"App","q":1,"v":0}]}') == [
        {"label": "Site", "quantity": 2, "revenue": 100.0}]
    assert discover_arrays('[{"n":"Site","q":2,"v":10},{"n":"App","q":2,"v":10}]') == []
    assert discover_arrays('[{"id":1,"n":"Site","q":7,"v":900},{"id":2,"n":"App","q":8,"v":800}]') == [
        {"label": "Site", "quantity": 1, "revenue": 900.0}, {"label": "App", "quantity": 2, "revenue": 800.0}]
    assert discover_arrays('[{"n":"Site","q":2,"v":100},"junk"]') == []
    assert discover_arrays("{truncated") == []


def test_badges_follow_the_label_rule():
    html = ('<div class="card"><b>12</b><span>Vendas realizadas</span></div>'
            '<div class="card"><span class="t">Total de atendimentos</span><b>230</b></div>'
            '<section><div><p>Total de atendimentos</p></div><div><i>45</i></div></section>')
    found = page_badges(html)
    assert [(b["value"], b["label"]) for b in found] == [(12, "Vendas realizadas"), (230, "230"),
                                                        (45, "Total de atendimentos")]
