"""Plain-Python versions of tokenizing and basic scoring, to check the Spark
expressions against on real and odd rows."""

import math
import string

ASCII_WS = " \t\n\r\x0b\x0c"
PUNCT = set(string.punctuation)


def tokens(text):
    if text is None:
        return []
    pieces, cur = [], []
    for ch in text:
        if ch in ASCII_WS:
            if cur:
                pieces.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    if cur:
        pieces.append("".join(cur))
    out = []
    for p in pieces:
        a, b = 0, len(p)
        while a < b and p[a] in PUNCT:
            a += 1
        while b > a and p[b - 1] in PUNCT:
            b -= 1
        s = p[a:b]
        t = s if len(s) >= 2 else p
        if len(t) >= 2:
            out.append(t)
    return out


def base_valences(toks, valences, degree_words):
    lows = [t.lower() for t in toks]
    out = []
    for i, w in enumerate(lows):
        if w in degree_words:
            out.append(0.0)
        elif w == "kind" and i + 1 < len(lows) and lows[i + 1] == "of":
            out.append(0.0)
        else:
            out.append(float(valences.get(w, 0.0)))
    return out


def round3(x):
    return math.floor(x * 1000 + 0.5) / 1000


def basic_scores(text, valences, degree_words):
    vals = base_valences(tokens(text), valences, degree_words)
    p = sum(v + 1 for v in vals if v > 0)
    n = sum(1 - v for v in vals if v < 0)
    z = sum(1 for v in vals if v == 0)
    total = p + n + z
    if total == 0:
        return 0.0, 0.0
    return round3(p / total), round3(n / total)


def _sign(x):
    return (x > 0) - (x < 0)


def _is_caps(t):
    return t.upper() == t and t.lower() != t


def full_valences(text, lex):
    """Each token's valence after all context rules, token by token."""
    toks = tokens(text)
    lows = [t.lower() for t in toks]
    n = len(toks)
    caps = [_is_caps(t) for t in toks]
    capdiff = any(caps) and not all(caps)
    degree = {w: 0.293 for w in lex.boosters}
    degree.update({w: -0.293 for w in lex.dampeners})
    but_at = lows.index("but") if "but" in lows else None
    lengths = sorted({len(p.split(" ")) for p in lex.idioms}, reverse=True)
    vals = []
    for i, w in enumerate(lows):
        if w in degree or (w == "kind" and i + 1 < n and lows[i + 1] == "of"):
            v = 0.0
        else:
            v = float(lex.valences.get(w, 0.0))
        v0 = v
        if v0 != 0:
            if caps[i] and capdiff:
                v += _sign(v) * 0.733
            for d, scale in ((1, 1.0), (2, 0.95), (3, 0.9)):
                j = i - d
                if j < 0 or lows[j] in lex.valences:
                    continue
                step = degree.get(lows[j], 0.0)
                if step != 0 and caps[j] and capdiff:
                    step += 0.733
                v += _sign(v) * step * scale
                negates = lows[j] in lex.negators or "n't" in lows[j]
                if negates and d > 1 and lows[j] == "never" and lows[j + 1] in ("so", "this"):
                    v *= {2: 1.5, 3: 1.25}[d]
                elif negates:
                    v *= -0.74
            idiom = None
            for size in lengths:
                if idiom is not None:
                    continue
                for k in range(size - 1, -1, -1):
                    start = i - k
                    if start >= 0 and start + size <= n:
                        phrase = " ".join(lows[start:start + size])
                        if phrase in lex.idioms:
                            idiom = lex.idioms[phrase]
                            break
            if idiom is not None:
                v = idiom
            if i >= 2 and lows[i - 2] in ("kind", "sort") and lows[i - 1] == "of":
                v -= _sign(v) * 0.293
            if i >= 1 and lows[i - 1] == "least" and (i < 2 or lows[i - 2] not in ("at", "very")):
                v *= -0.74
            if but_at is not None:
                v *= 0.5 if i < but_at else (1.5 if i > but_at else 1.0)
        vals.append(v)
    return vals


def full_scores(text, lex):
    """The scores of the full rule-based method."""
    vals = full_valences(text, lex)
    p = sum(v + 1 for v in vals if v > 0)
    nn = sum(1 - v for v in vals if v < 0)
    z = sum(1 for v in vals if v == 0)
    text = text or ""
    punct = min(text.count("!"), 4) * 0.292
    q = text.count("?")
    punct += 0.96 if q > 3 else (q * 0.18 if q > 1 else 0.0)
    if p > nn:
        p += punct
    elif nn > p:
        nn += punct
    total = p + nn + z
    if total == 0:
        return 0.0, 0.0
    return round3(p / total), round3(nn / total)
