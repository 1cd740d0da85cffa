"""All keys, tokens and passwords here are made up for the tests."""

import base64
import json

from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.llm.secret_scan import Span, find_secrets, redact, redact_secrets, scan_secrets


def der(tag, *parts):
    body = b"".join(parts)
    size = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2, "big")
    return bytes([tag]) + size + body


INTEGERS = [der(2, bytes([7] * 60)) for _ in range(8)]
RSA_KEY = der(0x30, der(2, b"\0"), *INTEGERS)
WRAPPED_KEY = der(0x30, der(2, b"\0"), der(0x30, der(6, b"\x2a\x03")), der(4, RSA_KEY))
field = lambda x: len(x).to_bytes(4, "big") + x
OPENSSH_KEY = (b"openssh-key-v1\0" + field(b"none") + field(b"none") + field(b"") + (1).to_bytes(4, "big")
               + field(b"public part") + field(b"private part"))
url64 = lambda x: base64.urlsafe_b64encode(x).decode().rstrip("=")


def kinds(text):
    return [s.kind for s in find_secrets(text)]


def test_forms_and_lengths():
    text = 'é PassWord = "abcdefghijkl" token:short AKIA' + "A" * 14 + " " + "0f" * 8 + " AKIA" + "A" * 13 + " " + "0f" * 7
    assert find_secrets(text) == [Span("assign", 2, 26), Span("access", 40, 58), Span("hex", 59, 75)]


def test_a_failing_assignment_uses_up_its_text():
    assert kinds("token=secret:abcdefghijklm") == []
    assert kinds("token: secret=abcdefghijklm") == ["assign"]


def test_letters_outside_ascii_do_not_match():
    assert kinds("\u017fecret=abcdefghijkl") == [] and kinds("to\u212aen=abcdefghijkl") == []


def test_private_keys_must_decode():
    for key in (RSA_KEY, WRAPPED_KEY, OPENSSH_KEY):
        text = base64.b64encode(key).decode()
        folded = "\n".join(text[i:i + 64] for i in range(0, len(text), 64))
        assert "key" in kinds(f"x {text} y") and "key" in kinds(f"-----\n{folded}\n-----") and "key" in kinds(f"{text}\nword")
        assert "key" not in kinds(base64.b64encode(key[:-3]).decode())
    assert "key" in kinds(RSA_KEY.hex()) and "key" not in kinds(RSA_KEY.hex()[:-2])


def test_a_key_ends_before_the_text_that_follows():
    encoded = base64.encodebytes(RSA_KEY).decode()
    text = "made-up key:\n" + encoded + "Then more text"
    assert [text[x.start:x.end] for x in find_secrets(text)] == [encoded.rstrip("\n")]


def test_a_key_in_a_quoted_string_has_escaped_line_ends():
    for key in (RSA_KEY, WRAPPED_KEY, OPENSSH_KEY):
        encoded = base64.b64encode(key).decode()
        for end in ("\n", "\r\n"):
            folded = end.join(encoded[i:i + 64] for i in range(0, len(encoded), 64))
            once = json.dumps({"private_key": f"-----BEGIN PRIVATE KEY-----{end}{folded}{end}-----END PRIVATE KEY-----{end}"})
            for text, inside in ((once, json.dumps(folded)[1:-1]), (json.dumps(once), json.dumps(json.dumps(folded)[1:-1])[1:-1])):
                assert [text[x.start:x.end].rstrip("=") for x in find_secrets(text) if x.kind == "key"] == [inside.rstrip("=")]
                assert inside not in redact(text)
    assert "key" in kinds(json.dumps(base64.encodebytes(RSA_KEY).decode() + "Then more text"))


def test_keys_in_configuration_files():
    for key in (RSA_KEY, WRAPPED_KEY, OPENSSH_KEY):
        lines = base64.encodebytes(key).decode().splitlines()
        pem = "-----BEGIN PRIVATE KEY-----\n" + "\n".join(lines) + "\n-----END PRIVATE KEY-----\n"
        for indent in ("    ", "\t"):
            text = "key: |\n" + "".join(indent + line + "\n" for line in pem.splitlines())
            assert [text[s.start:s.end] for s in find_secrets(text)] == [("\n" + indent).join(lines)]
        twice = base64.b64encode(pem.encode()).decode()
        for text in (f"tls.key: {twice}\n", f"tls.key: {twice}\nother\nword\n"):
            assert kinds(text) == ["key"] and (twice[:-4] not in redact(text))
    assert kinds("x: " + base64.b64encode(b"-----BEGIN CERTIFICATE-----\nmade up\n-----END").decode()) == []


def test_an_unpadded_key_before_one_word_lines():
    for extra in range(3):
        key = der(0x30, der(2, b"\0"), *INTEGERS[:7], der(2, bytes([7] * (60 + extra))))
        encoded = base64.b64encode(key).decode().rstrip("=")
        text = f"{encoded}\nregards\nsomebody\n"
        assert [text[s.start:s.end] for s in find_secrets(text)] == [encoded]


def test_signed_tokens_need_a_header():
    tail = f".{url64(b'{}')}.{url64(b'signature')}"
    assert "token" in kinds(url64(json.dumps({"alg": "HS256"}).encode()) + tail)
    assert "token" not in kinds(url64(json.dumps({"algo": "HS256"}).encode()) + tail)
    assert "token" not in kinds("eyabcdefghijkl.abc.def")


def test_redaction_merges_overlaps():
    assert redact("a token=" + "0f" * 20 + " b") == "a [secret] b"
    assert redact(None) is None and redact("") == ""


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet='pasword=:"AKI0f{}.ey \n', max_size=80))
def test_redacted_text_keeps_everything_else(text):
    covered = {i for s in find_secrets(text) for i in range(s.start, s.end)}
    assert redact(text, "") == "".join(c for i, c in enumerate(text) if i not in covered)


def test_every_row_gets_a_result(spark, documents):
    rows = [(1, None), (2, ""), (3, "key " + "0f" * 8), (3, "key " + "0f" * 8), (None, "é" * 100_000 + "0f" * 8)]
    found = sorted(((r.doc_id, r.secrets) for r in scan_secrets(documents(rows)).collect()), key=repr)
    assert found == sorted([(1, []), (2, []), (3, [("hex", 4, 20)]), (3, [("hex", 4, 20)]), (None, [("hex", 100_000, 100_016)])],
                           key=repr)
    clean = redact_secrets(documents(rows))
    assert clean.columns == documents(rows).columns
    assert sorted((r.text or "")[-12:] for r in clean.collect()) == ["", "", "key [secret]", "key [secret]", "éééé[secret]"]
    assert scan_secrets(documents([])).count() == 0
