"""SQL expressions that classify accounts by number, type and currency code."""

from __future__ import annotations

# Type codes for active and passive accounts. Both letters are Cyrillic (U+0410 and U+041F).
ACTIVE = "А"
PASSIVE = "П"

# Legacy and current numeric currency codes for the rouble.
ROUBLE_CODES = ("810", "643")

# Lengths of the account number prefixes that identify the first- and second-order ledger accounts.
FIRST_ORDER_DIGITS = 3
SECOND_ORDER_DIGITS = 5


def is_active(char_type: str = "char_type") -> str:
    """Return a predicate for active accounts. Any other type, even a Latin A, counts as passive."""
    return f"({char_type} = '{ACTIVE}')"


def signed_amount(net_debit: str, active_condition: str) -> str:
    """Convert a net debit to a balance change: as is for active accounts, negated otherwise."""
    return f"if({active_condition}, {net_debit}, -({net_debit}))"


def is_rouble(currency_code: str = "currency_code") -> str:
    """Return a predicate for accounts denominated in roubles."""
    return f"({currency_code} IN {ROUBLE_CODES})"


def ledger_account(account_number: str = "account_number") -> str:
    """Extract the second-order ledger account from an account number, as a string."""
    return f"substr({account_number}, 1, {SECOND_ORDER_DIGITS})"


def first_order_account(account_number: str = "account_number") -> str:
    """Extract the first-order ledger account, as a string, from an account or ledger number."""
    return f"substr({account_number}, 1, {FIRST_ORDER_DIGITS})"
