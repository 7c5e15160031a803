"""Small made-up documents, odd ones among them, and brute-force versions."""

import random
import zlib

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row int, words string"


def passage(seed: int, n: int, letters: str = "etaoinshrdlu") -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 8))) for _ in range(n))


def rows():
    """Texts made up for the tests: NULL, empty and very long ones, exact and
    near copies, repeated rows, shared passages. ``row`` and ``words`` are
    extra columns whose names the operators use themselves."""
    shared, base = passage(1, 80), passage(2, 120)
    texts = {
        1: base, 2: None, 3: "", 4: "One", 5: f"{passage(3, 40)}\n{shared}\n{passage(4, 30)}",
        6: f"{shared} {passage(5, 12)}", 7: base, 8: base.replace(base.split()[60], "changed", 1),
        9: passage(6, 9_000), 10: " \t\n ", 11: "a a a a a a a a a a a a", 12: shared[: len(shared) // 3],
        13: f"{passage(7, 20)} {shared} {base}", 14: "Wörter!  <b>&amp;</b> | # $ 中文 😀\n\nx\nx",
    }
    out = [(i, t, "en", "a" if i % 3 else None, len(t or ""), 1, "extra") for i, t in texts.items()]
    return [*out, out[0], out[4]]


def crc(ids) -> int:
    return zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))
