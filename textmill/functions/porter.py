"""Porter stemming as Spark column expressions.

This is M. F. Porter's suffix-stripping algorithm ("An algorithm for suffix
stripping", Program 14(3), 1980, steps 1a to 5b) as in the author's own
published implementation: step 2 also maps ``bli`` to ``ble`` and ``logi`` to ``log``,
and words under three characters are left alone. Only lowercase ``a e i o u``
are vowels, plus ``y`` after a consonant; every other character, upper case
included, is a consonant. Case is never changed.

Each step is one projection of a DataFrame, so the whole stemmer stays in the
JVM. Conditions on the measure *m* are evaluated on a consonant/vowel pattern
of the word (one ``c`` or ``v`` per character): *m* is the number of ``vc``
transitions in the pattern of the stem. The pattern of a stem is a prefix of
the pattern of the word, so one pattern per step serves every candidate
suffix.

Stemming is meant to run on a distinct vocabulary, never on every token
occurrence; :func:`textmill.operators.terms.stem_vocabulary` does that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Step 2 rules, with the published implementation's bli and logi: (suffix, replacement), m > 0.
STEP2_RULES = [
    ("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"),
    ("izer", "ize"), ("bli", "ble"), ("alli", "al"), ("entli", "ent"), ("eli", "e"),
    ("ousli", "ous"), ("ization", "ize"), ("ation", "ate"), ("ator", "ate"),
    ("alism", "al"), ("iveness", "ive"), ("fulness", "ful"), ("ousness", "ous"),
    ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"), ("logi", "log"),
]

# Step 3 rules: (suffix, replacement), m > 0.
STEP3_RULES = [
    ("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"),
    ("ical", "ic"), ("ful", ""), ("ness", ""),
]

# Step 4 suffixes, removed when m > 1; "ion" only after "s" or "t".
STEP4_SUFFIXES = [
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment",
    "ent", "ion", "ou", "ism", "ate", "iti", "ous", "ive", "ize",
]

_W = "_stem_w"
_CV = "_stem_cv"

# Characters other than a, e, i, o, u and y: all consonants.
_CONSONANT_CHARS = "bcdfghjklmnpqrstvwxzBCDFGHJKLMNPQRSTVWXYZAEIOU0123456789_'"

# Each step is written as Spark SQL text and applied with ``selectExpr``, so
# building the stemmer costs a handful of calls into the JVM rather than one
# per expression node. ``w`` and ``cv`` stand for the word and its pattern.


def _lit(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _prefix(text: str, n: str) -> str:
    return f"substr({text}, 1, {n})"


def _measure(cv: str, n: str) -> str:
    """m of the first ``n`` characters: the number of 'vc' transitions."""
    head = _prefix(cv, n)
    return f"((length({head}) - length(replace({head}, 'vc', ''))) div 2)"


def _has_vowel(cv: str, n: str) -> str:
    return f"(instr({_prefix(cv, n)}, 'v') > 0)"


def _char_at(text: str, pos: str) -> str:
    """1-based character."""
    return f"substr({text}, {pos}, 1)"


def _double_consonant(w: str, cv: str, n: str) -> str:
    """The first ``n`` characters end with two equal characters, the last a consonant."""
    return f"(({n}) >= 2 AND {_char_at(w, n)} = {_char_at(w, f'({n}) - 1')} AND {_char_at(cv, n)} = 'c')"


def _ends_cvc(w: str, cv: str, n: str) -> str:
    """The first ``n`` characters end consonant-vowel-consonant, the last not w, x or y."""
    return f"(({n}) >= 3 AND substr({cv}, ({n}) - 2, 3) = 'cvc' AND {_char_at(w, n)} NOT IN ('w', 'x', 'y'))"


def cv_pattern_sql(word: str) -> str:
    """One 'v' per vowel and one 'c' per consonant of ``word``, as SQL.

    Letters, digits, '_' and apostrophe map by one character translation. A
    ``y`` is a vowel exactly when the character before it is a consonant: a
    leading ``y`` becomes 'c', then plain replacements settle each ``y`` after
    a consonant and after a vowel. A word with another character, or with a
    run of ``y`` left over, falls back to an exact fold over its characters.
    """
    mapped = f"translate({word}, {_lit('aeiou' + _CONSONANT_CHARS)}, {_lit('vvvvv' + 'c' * len(_CONSONANT_CHARS))})"
    first = f"(CASE WHEN startswith({mapped}, 'y') THEN concat('c', substr({mapped}, 2)) ELSE {mapped} END)"
    settled = f"replace(replace({first}, 'cy', 'cv'), 'vy', 'vc')"
    fold = (f"aggregate(split({word}, ''), '', (acc, ch) -> concat(acc, CASE WHEN ch IN ('a', 'e', 'i', 'o', 'u') "
            f"THEN 'v' WHEN ch = 'y' AND substr(acc, -1, 1) = 'c' THEN 'v' ELSE 'c' END))")
    return f"(CASE WHEN length(translate({settled}, 'cv', '')) > 0 THEN {fold} ELSE {settled} END)"


def _step1a(w: str) -> str:
    n = f"length({w})"
    return (f"CASE WHEN endswith({w}, 'sses') THEN {_prefix(w, f'{n} - 2')} "
            f"WHEN endswith({w}, 'ies') THEN {_prefix(w, f'{n} - 2')} "
            f"WHEN endswith({w}, 'ss') THEN {w} "
            f"WHEN endswith({w}, 's') THEN {_prefix(w, f'{n} - 1')} ELSE {w} END")


def _step1b(w: str, cv: str) -> str:
    n = f"length({w})"
    ed = f"(endswith({w}, 'ed') AND {_has_vowel(cv, f'{n} - 2')})"
    ing = f"(endswith({w}, 'ing') AND {_has_vowel(cv, f'{n} - 3')})"
    k = f"(CASE WHEN {ed} THEN {n} - 2 ELSE {n} - 3 END)"
    stem = _prefix(w, k)
    tidy = (f"CASE WHEN endswith({stem}, 'at') OR endswith({stem}, 'bl') OR endswith({stem}, 'iz') "
            f"THEN concat({stem}, 'e') "
            f"WHEN {_double_consonant(w, cv, k)} AND {_char_at(w, k)} NOT IN ('l', 's', 'z') "
            f"THEN {_prefix(w, f'{k} - 1')} "
            f"WHEN {_measure(cv, k)} = 1 AND {_ends_cvc(w, cv, k)} THEN concat({stem}, 'e') "
            f"ELSE {stem} END")
    eed = f"CASE WHEN {_measure(cv, f'{n} - 3')} > 0 THEN {_prefix(w, f'{n} - 1')} ELSE {w} END"
    return f"CASE WHEN endswith({w}, 'eed') THEN {eed} WHEN {ed} OR {ing} THEN {tidy} ELSE {w} END"


def _step1c(w: str, cv: str) -> str:
    n = f"length({w})"
    return (f"CASE WHEN endswith({w}, 'y') AND {_has_vowel(cv, f'{n} - 1')} "
            f"THEN concat({_prefix(w, f'{n} - 1')}, 'i') ELSE {w} END")


def _longest_suffix(w: str, suffixes) -> str:
    """The longest of ``suffixes`` that ``w`` ends with, or ''."""
    branches = " ".join(f"WHEN endswith({w}, {_lit(x)}) THEN {_lit(x)}"
                        for x in sorted(suffixes, key=len, reverse=True))
    return f"(CASE {branches} ELSE '' END)"


def _replace_rules(w: str, cv: str, rules, min_measure: int) -> str:
    """Replace the longest matching suffix when the stem's m exceeds ``min_measure``."""
    suffix = _longest_suffix(w, [x for x, _ in rules])
    replacement = "(CASE " + " ".join(f"WHEN endswith({w}, {_lit(x)}) THEN {_lit(r)}"
                                      for x, r in sorted(rules, key=lambda rule: len(rule[0]), reverse=True)) + " END)"
    k = f"(length({w}) - length({suffix}))"
    return (f"CASE WHEN length({suffix}) > 0 AND {_measure(cv, k)} > {min_measure} "
            f"THEN concat({_prefix(w, k)}, {replacement}) ELSE {w} END")


def _step4(w: str, cv: str) -> str:
    suffix = _longest_suffix(w, STEP4_SUFFIXES)
    k = f"(length({w}) - length({suffix}))"
    ion_ok = f"({suffix} != 'ion' OR ({k} >= 1 AND {_char_at(w, k)} IN ('s', 't')))"
    return f"CASE WHEN length({suffix}) > 0 AND {_measure(cv, k)} > 1 AND {ion_ok} THEN {_prefix(w, k)} ELSE {w} END"


def _step5(w: str, cv: str) -> str:
    n = f"length({w})"
    a = _measure(cv, f"{n} - 1")
    drop_e = f"(endswith({w}, 'e') AND ({a} > 1 OR ({a} = 1 AND NOT {_ends_cvc(w, cv, f'{n} - 1')})))"
    w5a = f"(CASE WHEN {drop_e} THEN {_prefix(w, f'{n} - 1')} ELSE {w} END)"
    n5a = f"length({w5a})"
    # The pattern of w5a is a prefix of the pattern of w.
    return f"CASE WHEN endswith({w5a}, 'll') AND {_measure(cv, n5a)} > 1 THEN {_prefix(w5a, f'{n5a} - 1')} ELSE {w5a} END"


def stem_column(df: DataFrame, token_col: str = "token", term_col: str = "term") -> DataFrame:
    """Add ``term_col``, the Porter stem of ``token_col``, to ``df``.

    The result is a chain of projections; callers that filter or join on the
    stem should put a barrier after it (see ``stem_vocabulary``).
    """
    others = [f"`{c}`" for c in df.columns if c not in (_W, _CV)]
    tok, w, cv = f"`{token_col}`", f"`{_W}`", f"`{_CV}`"

    def step(frame: DataFrame, expr: str, with_cv: bool = True) -> DataFrame:
        frame = frame.selectExpr(*others, f"{expr} AS {w}")
        if with_cv:
            frame = frame.selectExpr(*others, w, f"{cv_pattern_sql(w)} AS {cv}")
        return frame

    out = step(df, _step1a(tok))
    out = step(out, _step1b(w, cv))
    # Step 1c changes at most the last character and every step 2 suffix has at
    # least three characters, so the pattern of step 1b's result serves step 2.
    out = out.selectExpr(*others, f"{_step1c(w, cv)} AS {w}", cv)
    out = step(out, _replace_rules(w, cv, STEP2_RULES, 0))
    out = step(out, _replace_rules(w, cv, STEP3_RULES, 0))
    out = step(out, _step4(w, cv))
    out = out.selectExpr(*others, f"{_step5(w, cv)} AS {w}")
    return out.selectExpr(*others, f"CASE WHEN length({tok}) < 3 THEN {tok} ELSE {w} END AS `{term_col}`")
