"""Documents made up for the tests: nulls, blanks, long texts, copies, near copies and shared passages."""

import random
import re

DOCUMENTS = "doc_id long, text string, source string, row string, id string"


def documents(seed: int = 1, n: int = 60) -> list[tuple]:
    rng = random.Random(seed)
    vocabulary = ["the", "of", "and", "to", "É", "ñu", "Ünd", "is"] + ["".join(rng.choices("abcdeé", k=rng.randint(1, 12))) for _ in range(300)]
    prose = lambda k: " ".join(rng.choices(vocabulary, k=k))
    passage, line = prose(70), "Share this  Page with é friends"
    texts = [None, "", " \t\n", "one", "one two three", "\n\n", "x" * 5000, "a b " * 900, passage, passage + " tail"]
    texts += ["ONE TWO three", "one two\vthree\x0cfour\r\nfive", "it's 12 o'clock, don't <|endoftext|> «q» 3½ é İx"]
    while len(texts) < n:
        kind = rng.randrange(6)
        text = prose(rng.randint(1, 400))
        if kind == 0:
            text = f"{prose(rng.randint(0, 90))} {passage}\n{prose(20)}"
        elif kind == 1 and (known := rng.choice(texts)):
            text = known
        elif kind == 2 and (known := rng.choice(texts)):
            words = known.split(" ")
            words[rng.randrange(len(words))] = "changed"
            text = " ".join(words)
        elif kind == 3:
            text = "\n".join(rng.choice([line, line.upper().replace("É", "é"), f"  {line}\r", prose(6), ""]) for _ in range(150))
        texts.append(text)
    sources = [None, "b", "a", "a", "ä"]
    return [(7 * i - 50, t, rng.choice(sources), f"r{i}", None) for i, t in enumerate(texts)]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
