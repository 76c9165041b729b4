"""Statistical tests, in Spark SQL, of whether a token is a uniformly random string.

A token's encoding is the smallest alphabet that contains it. The null hypothesis of uniform draws
from that alphabet is checked with a chi-squared test on individual symbols, another on symbol
classes (which has power when a token is shorter than its alphabet), a runs test and a
serial-correlation test. Fisher's method combines the four into one p-value.
"""

import math
from string import ascii_lowercase, ascii_uppercase, digits

from finpanel.llm.distributions import chi_squared_z_sql, normal_tail_sql

TOKEN_CHARACTERS = "A-Za-z0-9+/_-"

# The detection pattern and alphabet of each encoding, smallest alphabet first. The base32 and
# base36 encodings require a digit, or every long word would match them.
_ENCODINGS = {
    "hex": ("[0-9a-f]+", digits + "abcdef"),
    "upper_hex": ("[0-9A-F]+", digits + "ABCDEF"),
    "base32": ("(?=.*[2-7])[2-7A-Z]+", "234567" + ascii_uppercase),
    "base36": ("(?=.*[0-9])[0-9a-z]+", digits + ascii_lowercase),
    "upper_base36": ("(?=.*[0-9])[0-9A-Z]+", digits + ascii_uppercase),
    "base62": ("[0-9A-Za-z]+", digits + ascii_uppercase + ascii_lowercase),
    "base64": (".*", "+/" + digits + ascii_uppercase + ascii_lowercase),
}
# The base64 symbols "+" and "/" are too rare for a chi-squared cell of their own.
_SYMBOL_CLASSES = ("[0-9+/]", "[A-Z]", "[a-z]")
_MIN_P_VALUE = "1e-60D"
# Correlation between the serial-correlation and runs statistics under the null hypothesis.
_SERIAL_RUNS_CORRELATION = -0.75


def randomness_tests_sql(token: str) -> str:
    """Return SQL for a struct of a token's ``encoding`` and its combined ``p_value``."""
    cases = " ".join(
        f"WHEN symbols RLIKE '^{pattern}$' THEN struct('{name}' AS name, '{alphabet}' AS alphabet)"
        for name, (pattern, alphabet) in _ENCODINGS.items()
    )
    p_values = [
        _one_sided_p_value_sql(chi_squared_z_sql(_symbol_chi_squared_sql(), "k - 1")),
        _one_sided_p_value_sql(_class_z_sql()),
        _two_sided_p_value_sql("runs"),
        _two_sided_p_value_sql(_serial_z_sql()),
    ]
    neg_log_p_sum = " + ".join(
        f"-ln(greatest({p_value}, {_MIN_P_VALUE}))" for p_value in p_values
    )
    series = " + ".join(
        f"pow(surprise, {i}) / {math.factorial(i)}" for i in range(len(p_values))
    )
    return _let_sql(
        f"struct(encoding.name AS encoding, exp(-surprise) * ({series}) AS p_value)",
        symbols=f"translate({token}, '-_', '+/')",
        encoding=f"CASE {cases} END",
        k="double(length(encoding.alphabet))",
        n="double(length(symbols))",
        # Each symbol's rank in the alphabet, centred on zero.
        ranks="transform(split(symbols, ''), s -> instr(encoding.alphabet, s) - (k + 1) / 2)",
        runs=_runs_z_sql(),
        surprise=neg_log_p_sum,
    )


def _symbol_chi_squared_sql() -> str:
    sum_of_squares = _array_sum_sql(
        "split(encoding.alphabet, '')", "pow(n - length(replace(symbols, item)), 2)"
    )
    return f"{sum_of_squares} * k / n - n"


def _class_z_sql() -> str:
    cells = ", ".join(
        f"struct(regexp_count(symbols, '{symbol_class}') AS seen,"
        f" regexp_count(encoding.alphabet, '{symbol_class}') * n / k AS due)"
        for symbol_class in _SYMBOL_CLASSES
    )
    statistic = _array_sum_sql("cells", "pow(item.seen - item.due, 2) / item.due")
    return _let_sql(
        chi_squared_z_sql(statistic, "size(cells) - 1"),
        cells=f"filter(array({cells}), cell -> cell.due > 0)",
    )


def _runs_z_sql() -> str:
    """Return SQL for the runs-test z-score.

    Each transition between the lower and upper half of the alphabet starts a run, and has
    probability 0.5 under the null hypothesis.
    """
    transitions = _sum_adjacent_pairs_sql("int(ranks[item - 1] * ranks[item] < 0)")
    return f"(2 * {transitions} - (n - 1)) / sqrt(n - 1)"


def _serial_z_sql() -> str:
    """Return SQL for the serial-correlation z-score.

    It is decorrelated from the runs statistic because Fisher's method requires independent tests.
    """
    products = _sum_adjacent_pairs_sql("ranks[item - 1] * ranks[item]")
    z = f"{products} / ((k * k - 1) / 12) / sqrt(n - 1)"
    return f"({z} - {_SERIAL_RUNS_CORRELATION}D * runs) / {math.sqrt(1 - _SERIAL_RUNS_CORRELATION**2)}D"


def _sum_adjacent_pairs_sql(term: str) -> str:
    return _array_sum_sql("sequence(1, int(n) - 1)", term)


def _array_sum_sql(items: str, term: str) -> str:
    return f"aggregate({items}, 0D, (total, item) -> total + {term})"


def _one_sided_p_value_sql(z: str) -> str:
    return _let_sql(normal_tail_sql("z"), z=z)


def _two_sided_p_value_sql(z: str) -> str:
    return f"least(1D, 2 * {_one_sided_p_value_sql(f'abs({z})')})"


def _let_sql(body: str, **bindings: str) -> str:
    """Bind intermediate values to names within a SQL expression, so that each is evaluated once."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body
