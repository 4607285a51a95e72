"""SQL predicates that classify accounts by login. Null logins match none of them."""

from forgeboard.schemas import UNKNOWN


def is_bot(login: str) -> str:
    return f"endswith({login}, '[bot]')"


def is_named_person(login: str) -> str:
    return f"({login} NOT IN ('', '{UNKNOWN}') AND NOT {is_bot(login)})"
