"""Plain and encoded secrets. All credentials here are made up for the test."""

import base64
import gzip
import random
import tracemalloc
import urllib.parse
import zlib

import pytest

from deliverylens.llm.secrets import WINDOW, find_secrets, redact_documents, redacted, scan_documents

KEY = "AKIA" + "EXAMPLE0MADEUP12"
PASSWORD = "password=made-up-for-test-1"
escape_all = lambda s: "".join(f"%{b:02x}" for b in s.encode())
unicode_all = lambda s: "".join(f"\\u{ord(c):04x}" for c in s)
b64 = lambda b: base64.b64encode(b if isinstance(b, bytes) else b.encode()).decode()


def test_plain_rules():
    text = f"é {KEY} x token: secret = abcdefghijkl; API_Key='0123456789abcdef' toKen=short AKIASHORT"
    plain, found = find_secrets(text)
    assert plain == found
    assert [(k, text[a:b]) for k, a, b in plain] == [
        ("access", KEY), ("assign", "API_Key='0123456789abcdef"), ("hex", "0123456789abcdef")]
    assert find_secrets("ſecret=abcdefghijklmnop")[1] == find_secrets(None)[1] == find_secrets("")[1] == []


@pytest.mark.parametrize("wrap", [
    escape_all, unicode_all, b64, lambda s: b64(gzip.compress(s.encode())), lambda s: b64(zlib.compress(s.encode())),
    lambda s: escape_all(b64(s)), lambda s: b64(escape_all(s)), lambda s: b64(b64(unicode_all(s))),
    lambda s: urllib.parse.quote(urllib.parse.quote("k=" + escape_all(s))),
    lambda s: b64(gzip.compress(b64(gzip.compress(s.encode())).encode()))])
@pytest.mark.parametrize("secret", [KEY, PASSWORD])
def test_each_wrapping_is_found_where_it_stands(wrap, secret):
    text = f"früh {wrap(secret)} danach"
    found = [(a, b) for _, a, b in find_secrets(text)[1]]
    assert found and min(a for a, _ in found) >= 5 and max(b for _, b in found) <= len(text) - 7
    assert redacted(text).startswith("früh ") and redacted(text).endswith(" danach")
    assert find_secrets(redacted(text))[1] == []


def test_escapes_map_to_exact_places():
    text = f"see ?q={escape_all(KEY)}&b=%20c"
    [(kind, a, b)] = find_secrets(text)[1]
    assert (kind, text[a:b]) == ("access", escape_all(KEY))


@pytest.mark.parametrize("text,secret", [
    (r'{"password": "\u0068unter2hunter2"}', r'password": "\u0068unter2hunter2'),
    ("é\npassword = %68unter2hunter2 x", "password = %68unter2hunter2"),
    ("%C3%A9%20secret%3A made-up-%66or-test", "secret%3A made-up-%66or-test"),
    (r"\ud83d\ude00token= \u006dade-up-for-test \ud83d", r"token= \u006dade-up-for-test"),
])
def test_keyword_and_escaped_value_with_a_space_between(text, secret):
    assert ("assign", secret) in [(kind, text[a:b]) for kind, a, b in find_secrets(text)[1]]


@pytest.mark.parametrize("secret", [KEY, PASSWORD])
@pytest.mark.parametrize("pack", [str.encode, lambda s: gzip.compress(s.encode()), lambda s: zlib.compress(s.encode())])
def test_base64_on_several_lines_or_after_other_digits(pack, secret):
    config = f"owner: Zoë\n{secret}\nplace: Köln \x00"
    packed = b64(pack(config))
    for width in (10, 19, 64, 76):
        for gap in ("\n", "\r\n    "):
            text = "data\n" + gap.join(packed[n:n + width] for n in range(0, len(packed), width)) + " end"
            assert find_secrets(text)[1], (width, gap)
            assert find_secrets(redacted(text))[1] == [] and redacted(text).endswith(" end")
    for before in ("", "/", "d/", "/d/", "x.org/d/", "https://x.org/path/"):
        assert find_secrets(before + packed)[1], before


def test_places_in_base64_with_accents_and_line_breaks():
    packed = b64(f"éöü {KEY} ß".encode())
    start, end = 7 * 4 // 3, -(-(7 + len(KEY)) * 4 // 3)
    text = f"ä: {packed[:20]}\n{packed[20:]}"
    assert find_secrets(text)[1] == [("access", 3 + start, 4 + end)]


def test_plain_text_is_left_alone():
    text = "Wir haben Donaudampfschifffahrtsgesellschaft 100% sicher \\user %zz " + "ordinarylongwordwithoutsecrets " * 50
    assert redacted(text) is text


def test_odd_rows(spark):
    rows = [(1, f"a {KEY}", "x"), (1, f"a {KEY}", "x"), (None, None, "y"), (3, "", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    assert sorted((str(r.doc_id), r.n_access, r.spans) for r in scan_documents(docs).collect()) == [
        ("1", 1, "access:2:22"), ("1", 1, "access:2:22"), ("3", 0, ""), ("None", 0, "")]
    clean = redact_documents(docs)
    assert clean.columns == docs.columns
    assert sorted((r.text or "", r.spans) for r in clean.collect()) == [
        ("", "y"), ("", "z"), ("a [secret]", "x"), ("a [secret]", "x")]
    assert scan_documents(docs.limit(0)).count() == 0


def test_memory_stays_small_for_a_text_that_inflates_a_thousandfold():
    packer = zlib.compressobj()
    data = b"".join([*(packer.compress(b"plain words, line by line.\n" * 40_000) for _ in range(200)),
                     packer.compress(PASSWORD.encode()), packer.flush()])
    text = b64(data)
    tracemalloc.start()
    found = find_secrets(text)[1]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == [("assign", 0, len(text))] and peak < 100 << 20  # the layer holds 216 MB


def test_an_encoded_layer_across_the_edge_of_a_window_stays_whole():
    rng = random.Random(1)
    inner = b64(gzip.compress(rng.randbytes(200_000) + f" {PASSWORD} ".encode() + rng.randbytes(200_000)))
    text = b64(zlib.compress(b"word " * ((WINDOW - 250_000) // 5) + inner.encode() + b" end"))
    assert ("assign", 0, len(text)) in find_secrets(text)[1]


def runs_of(text, allowed):
    """Start and end of each longest stretch of allowed characters."""
    edges = [n for n in range(len(text) + 1) if (n > 0 and text[n - 1] in allowed) != (n < len(text) and text[n] in allowed)]
    return list(zip(edges[::2], edges[1::2]))


def test_plain_findings_match_a_character_by_character_search():
    rng = random.Random(2)
    parts = ["AKIA", "A", "K", "0F", "9" * 7, "abc", "deadbeef", "é", " ", "x", "-", "ZZ" * 5]
    for _ in range(300):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(30)))
        expected = [("hex", a, b) for a, b in runs_of(text, "0123456789abcdef") if b - a >= 16]
        for a, b in runs_of(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"):
            start = text.find("AKIA", a, b)
            if start >= 0 and b - start >= 18:
                expected.append(("access", start, b))
        assert sorted(find_secrets(text)[0]) == sorted(expected)
