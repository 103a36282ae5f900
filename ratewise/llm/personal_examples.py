"""Labelled texts to learn the finding of personal data from.

No labelled texts come with a corpus, so the finder learns from texts made
here: invented words with phone, card and account numbers and credentials
among them, and beside these the order numbers, dates, amounts, versions and
checksums that look like them.  All of it is drawn at random.
"""

from __future__ import annotations

import random
import string
import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LETTERS = ("etaoinshrdlucmfwyp", "enirsatdhulcgmobwfkzü", "aeiouñlsrndcmtpbgáéó", "есаинтоврлкмдпуя")


def luhn_sum(digits: str) -> int:
    """The check sum of a card number, 0 where it is right."""
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10


def account_remainder(account: str) -> int:
    """The remainder of an international account number by 97, 1 where it is right."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97


class ExampleMaker:
    """Makes one text from a seed, with the kind and place of the personal data in it."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.letters = self.random.choice(LETTERS)

    def digits(self, n: int, first: str = "0123456789") -> str:
        return self.random.choice(first) + "".join(self.random.choices("0123456789", k=n - 1))

    def words(self, low: int, high: int) -> str:
        return " ".join("".join(self.random.choices(self.letters, k=self.random.randint(2, 9)))
                        for _ in range(self.random.randint(low, high)))

    def phone(self) -> str:
        pick = self.random.choice
        if self.random.random() < 0.5:
            area, sep = self.digits(3), pick("- .")
            return pick(("+1 ", "+1 ", "+1-", "")) + pick((f"({area}) ", f"({area}) ", area + sep)) + self.digits(3) + sep + self.digits(4)
        sep = pick(" -")
        return (pick(("+", "+", "00")) + self.digits(2, "23456789") + sep + self.digits(self.random.randint(2, 4), "123456789")
                + sep + self.digits(self.random.randint(5, 7)))

    def card(self, right: bool = True) -> str:
        n = self.random.choice((16, 16, 16, 16, 15, 14, 13, 19))
        number = self.digits(n - 1, "3456" if right else string.digits)
        number += next(str(d) for d in range(10) if (luhn_sum(number + str(d)) == 0) == right)
        sep = self.random.choice(("", "", " ", "-"))
        return sep.join(number[k:k + 4] for k in range(0, n, 4)) if sep else number

    def account(self, right: bool = True) -> str:
        country, body = "".join(self.random.choices(string.ascii_uppercase, k=2)), self.digits(self.random.choice((12, 16, 18, 20)))
        check = (98 - account_remainder(country + "00" + body) + (0 if right else self.random.randint(1, 80))) % 97
        number = f"{country}{check if check > 1 or not right else check + 97:02d}{body}"
        return " ".join(number[k:k + 4] for k in range(0, len(number), 4)) if self.random.random() < 0.5 else number

    def random_text(self, low: int, high: int) -> str:
        alphabet = self.random.choice(("0123456789abcdef", string.ascii_letters + string.digits, string.ascii_letters + string.digits + "-_"))
        return "1a" + "".join(self.random.choices(alphabet, k=self.random.randint(low, high)))

    def decoy(self) -> str:
        """Something that is no personal data, however it looks."""
        pick, digits = self.random.choice, self.digits
        return pick((
            lambda: self.card(False), lambda: self.card(False), lambda: self.account(False), lambda: digits(self.random.randint(1, 12)),
            lambda: f"{digits(2)}.{digits(2)}.20{digits(2)}", lambda: f"20{digits(2)}-{digits(2)}-{digits(2)}",
            lambda: f"20{digits(2)}-{digits(2)}-{digits(2)} {digits(2)}:{digits(2)}", lambda: f"({digits(4)}) {digits(2)}", lambda: f"0.{digits(8)}",
            lambda: f"{digits(3)} {digits(3)} {digits(3)}", lambda: f"{digits(1)}.{digits(2)}.{digits(1)}", lambda: f"{digits(3)}.{digits(3)}.{digits(2)}.{digits(3)}",
            lambda: pick(("commit ", "sha1 ", "checksum ", "")) + self.random_text(30, 40), lambda: "/" + self.words(2, 4).replace(" ", "-") + "-" + digits(6),
            lambda: pick(("key: ", "token ", "author: ", "keys = ")) + self.words(2, 3), lambda: " ".join(digits(2) for _ in range(9))))()

    def example(self) -> tuple[str, set[tuple[str, int, int]]]:
        """A text and the ``(kind, start, end)`` of its personal data."""
        text, found, pick = self.words(0, 6), set(), self.random.random
        for _ in range(self.random.randint(1, 6)):
            text += self.random.choice((" ", " ", " ", "\n", ", ", " | ", ": ")) if pick() < 0.9 else ""
            kind = self.random.choice(("phone", "phone", "card", "card", "secret", "account", "decoy", "decoy", "decoy", "decoy"))
            if kind == "decoy":
                text += self.decoy()
            else:
                lead = {"phone": ("tel. ", "phone: ", "call "), "card": ("card ", "visa: "), "account": ("IBAN ", "account: "), "secret": ()}[kind]
                item, close = {"phone": self.phone, "card": self.card, "account": self.account}.get(kind, lambda: self.random_text(8, 44))(), ""
                if kind == "secret":
                    close = self.random.choice(('"', '"', "'", ""))
                    text += self.random.choice(("token", "api_key", "TOKEN", "secret", "password", "access_token", "auth_key")) + self.random.choice((" = ", "=", ": ")) + close
                elif pick() < 0.3:
                    text += self.random.choice(lead)
                if text and text[-1].isalnum():
                    text += " "
                found.add((kind, len(text), len(text) + len(item)))
                text += item + close
            text += self.random.choice((" ", " ", " ", ". ", ", ", "\n", "$$$ ", ")"))
            if pick() < 0.75:
                text += self.words(1, 5)
        return text, found
