from tarnmill.functions.network import address_block, ipv4_number
from tests.support import evaluate_expression


def test_converts_ipv4_address_to_integer(spark):
    cases = {"0.0.0.0": 0, "010.001.0.09": 167837705, "255.255.255.255": 2**32 - 1}
    assert evaluate_expression(spark, ipv4_number, cases) == cases


def test_invalid_ipv4_address_returns_null(spark):
    invalid_ips = [
        "256.0.0.1",
        "1.2.3",
        "1.2.3.4.5",
        " 1.2.3.4",
        "1.2.3.4\n",
        "0001.2.3.4",
        "١.2.3.4",
    ]
    assert set(
        evaluate_expression(
            spark, ipv4_number, [*invalid_ips, "::1", "", None]
        ).values()
    ) == {None}


def test_address_block_returns_16_bit_prefix(spark):
    cases = {65535: 0, 65536: 1, 2**32 - 1: 65535, None: None}
    assert evaluate_expression(spark, address_block, cases, "bigint") == cases
