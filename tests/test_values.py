"""Typing of raw cell text and the JSON member splitter (no Spark needed)."""
from censolake.functions.values import declared, inferred


def test_declared_types():
    assert declared("Hola", "C") == ("string", "Hola")
    assert declared("   ", "C") == ("null", None)
    assert declared(None, "C") == ("null", None)
    assert declared("  123", "N") == ("int", "123")
    assert declared("  1500.50", "N") == ("float", "1500.5")
    assert declared("T", "L") == ("bool", "true")
    assert declared("f", "L") == ("bool", "false")
    assert declared("***", "N") == ("string", "***")
    assert declared("1.5", "F") == ("string", "1.5")
    assert declared("?", "L") == ("string", "?")
    assert declared("20190114", "D") == ("string", "20190114")
    assert declared("007", "N") == ("int", "7")


def test_inferred_types():
    assert inferred(" 007 ") == ("int", "7")
    assert inferred("1e3") == ("float", "1000.0")
    assert inferred("95.2") == ("float", "95.2")
    assert inferred("01001") == ("int", "1001")
    assert inferred("nan") == ("string", "nan")
    assert inferred("inf") == ("string", "inf")
    assert inferred("1_000") == ("string", "1_000")
    assert inferred("  ") == ("null", None)
    assert inferred(None) == ("null", None)
    assert inferred("Jalisco ") == ("string", "Jalisco")
    assert inferred("1e16") == ("float", "1e+16")
