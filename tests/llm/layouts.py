"""Synthetic web pages with varied layouts and non-semantic markup, each paired with its expected article blocks."""

import random

_SYLLABLES = "an be cor di el fa gu hin is jo ka lum me nor ov pa qui ra sen tu".split()


def random_sentence(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ).capitalize()


def random_paragraph(rng: random.Random, max_sentences: int) -> str:
    return " ".join(
        f"{random_sentence(rng, rng.randint(4, 16))}."
        for _ in range(rng.randint(1, max_sentences))
    )


def unnamed_page(seed: int) -> tuple[str, list[str]]:
    """Return a page of article text and boilerplate with opaque or no class names, and its expected article blocks."""
    rng = random.Random(seed)
    has_class_names = rng.random() < 0.7

    def wrap(class_id: int, content: str, tag: str = "div") -> str:
        return f"<{tag}{f' class=x{class_id}' * has_class_names}>{content}</{tag}>"

    headline = random_sentence(rng, 6)
    heading_tag = rng.choice(["h1", "h2"])
    blocks = [("p", random_paragraph(rng, 6)) for _ in range(rng.randint(3, 14))]
    for tag in rng.sample(["h3", "blockquote", "pre"], rng.randrange(4)):
        blocks.insert(rng.randrange(1, len(blocks)), (tag, random_sentence(rng, 5)))
    html_blocks = [f"<{tag}>{text}</{tag}>" for tag, text in blocks]
    html_blocks.insert(rng.randrange(1, len(blocks)), wrap(0, random_sentence(rng, 8)))
    body = "".join(html_blocks)
    article = f"<{heading_tag}>{headline}</{heading_tag}>" + rng.choice(
        [body, wrap(1, body)]
    )

    menu = wrap(
        2, "".join(f"<a href=/>{random_sentence(rng, 1)}</a> " for _ in range(6))
    )
    notice = wrap(3, f"<p>{random_paragraph(rng, 2)}</p>")
    comment_items = (
        wrap(4, f"<b>{random_sentence(rng, 2)}</b><p>{random_paragraph(rng, 4)}</p>")
        for _ in range(rng.randrange(12))
    )
    comments = wrap(5, f"<h3>{random_sentence(rng, 2)}</h3>{''.join(comment_items)}")
    teasers = "".join(
        wrap(
            6,
            f"<h4><a>{random_sentence(rng, 4)}</a></h4><p>{random_paragraph(rng, 2)}</p>",
        )
        for _ in range(4)
    )
    columns = rng.choice(
        [
            wrap(7, article) + comments + wrap(8, teasers),
            wrap(8, teasers) + wrap(9, wrap(7, article) + comments),
            f"<table><tr>{wrap(8, teasers, 'td')}{wrap(9, wrap(7, article) + comments, 'td')}</table>",
        ]
    )
    html = f"<title>{headline} | Daily</title><body>{menu}{notice}{columns}{wrap(10, random_paragraph(rng, 1))}"
    return html, [headline, *(text for _, text in blocks)]
