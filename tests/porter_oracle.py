"""Plain-Python Porter stemmer used only as a test oracle.

It follows M. F. Porter (1980) step by step on a character list, in the
form of the author's published implementation (``bli``/``ble``, ``logi``/``log``,
words under three characters untouched, only lowercase vowels). It is
written independently of the Spark expressions it checks.
"""

from __future__ import annotations


def _is_consonant(w: str, i: int) -> bool:
    ch = w[i]
    if ch in "aeiou":
        return False
    if ch == "y":
        return True if i == 0 else not _is_consonant(w, i - 1)
    return True


def _measure(stem: str) -> int:
    m = 0
    prev_vowel = False
    for i in range(len(stem)):
        cons = _is_consonant(stem, i)
        if cons and prev_vowel:
            m += 1
        prev_vowel = not cons
    return m


def _has_vowel(stem: str) -> bool:
    return any(not _is_consonant(stem, i) for i in range(len(stem)))


def _double_consonant(w: str) -> bool:
    return len(w) >= 2 and w[-1] == w[-2] and _is_consonant(w, len(w) - 1)


def _cvc(w: str) -> bool:
    n = len(w)
    if n < 3:
        return False
    if not _is_consonant(w, n - 1) or _is_consonant(w, n - 2) or not _is_consonant(w, n - 3):
        return False
    return w[-1] not in "wxy"


def _first_match(w: str, suffixes):
    for s in sorted(suffixes, key=len, reverse=True):
        if w.endswith(s):
            return s
    return None


def stem(word: str) -> str:
    if len(word) < 3:
        return word
    w = word
    # 1a
    if w.endswith("sses") or w.endswith("ies"):
        w = w[:-2]
    elif w.endswith("ss"):
        pass
    elif w.endswith("s"):
        w = w[:-1]
    # 1b
    if w.endswith("eed"):
        if _measure(w[:-3]) > 0:
            w = w[:-1]
    else:
        stem_ = None
        if w.endswith("ed") and _has_vowel(w[:-2]):
            stem_ = w[:-2]
        elif w.endswith("ing") and _has_vowel(w[:-3]):
            stem_ = w[:-3]
        if stem_ is not None:
            w = stem_
            if w.endswith("at") or w.endswith("bl") or w.endswith("iz"):
                w += "e"
            elif _double_consonant(w) and w[-1] not in "lsz":
                w = w[:-1]
            elif _measure(w) == 1 and _cvc(w):
                w += "e"
    # 1c
    if w.endswith("y") and _has_vowel(w[:-1]):
        w = w[:-1] + "i"
    # 2
    step2 = {
        "ational": "ate", "tional": "tion", "enci": "ence", "anci": "ance", "izer": "ize",
        "bli": "ble", "alli": "al", "entli": "ent", "eli": "e", "ousli": "ous",
        "ization": "ize", "ation": "ate", "ator": "ate", "alism": "al", "iveness": "ive",
        "fulness": "ful", "ousness": "ous", "aliti": "al", "iviti": "ive", "biliti": "ble",
        "logi": "log",
    }
    s = _first_match(w, step2)
    if s is not None and _measure(w[: -len(s)]) > 0:
        w = w[: -len(s)] + step2[s]
    # 3
    step3 = {"icate": "ic", "ative": "", "alize": "al", "iciti": "ic", "ical": "ic", "ful": "", "ness": ""}
    s = _first_match(w, step3)
    if s is not None and _measure(w[: -len(s)]) > 0:
        w = w[: -len(s)] + step3[s]
    # 4
    step4 = ["al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent",
             "ion", "ou", "ism", "ate", "iti", "ous", "ive", "ize"]
    s = _first_match(w, step4)
    if s is not None:
        base = w[: -len(s)]
        ok = _measure(base) > 1
        if s == "ion":
            ok = ok and len(base) >= 1 and base[-1] in "st"
        if ok:
            w = base
    # 5a
    if w.endswith("e"):
        base = w[:-1]
        m = _measure(base)
        if m > 1 or (m == 1 and not _cvc(base)):
            w = base
    # 5b
    if w.endswith("ll") and _measure(w) > 1:
        w = w[:-1]
    return w
