"""Made-up page layouts whose main text is known, to train the extraction of main texts."""

from __future__ import annotations

from random import Random

#: What sites call the element around the main text, and the ones around everything else.
MAIN = ['article', 'main', 'div class="content"', 'div class="post-body"', 'div id="article"', 'section class="story"',
        'div class="entry-content"', 'div']
OTHER = ['nav', 'header', 'footer', 'aside', 'div class="ad"', 'div class="advert banner"', 'div class="sidebar"',
         'div class="menu"', 'div id="footer"', 'div class="header top"', 'div class="cookie notice"', 'form',
         'div class="related links"', 'div class="share social"', 'div class="newsletter subscribe"']
#: Names of paragraphs that belong to the main text although a word in them often means something else.
MISLEADING = ["share-price", "ad-free", "related-work", "search-results", "button-up", "menu-of-the-day", "notice-board", "form-and-function"]
COMMENTS = ['section id="comments"', 'div class="comments"', 'div class="comment-list"']


def _text(rng: Random, most: int) -> str:
    return " ".join("x" * rng.randint(1, 9) for _ in range(rng.randint(1, most))) + "."


def _element(opening: str, inside: str, kept: int) -> str:
    name, _, rest = opening.partition(" ")
    return f'<{name} {rest} data-kept="{kept}">{inside}</{name}>'


def _other(rng: Random, opening: str) -> str:
    links = "".join(f'<li><a href="/">{_text(rng, 3)}</a></li>' for _ in range(rng.randint(2, 9)))
    inside = rng.choice([f"<ul>{links}</ul>", _text(rng, 30), f"<p>{_text(rng, 25)}</p>", f"<div>{_text(rng, 12)}</div><ul>{links}</ul>"])
    return _element(opening, inside, 0)


def _parts(rng: Random) -> str:
    """The blocks of a main text, which may be a single paragraph, with some that don't belong to it."""
    parts = [f"<h1>{_text(rng, 10)}</h1>"] if rng.random() < 0.8 else []
    for _ in range(rng.choice([1, 1, rng.randint(2, 15), rng.randint(2, 15)])):
        kind, most = rng.random(), rng.choice([2, 20, 80, 300])
        if kind < 0.75:
            parts.append(f"<p>{_text(rng, most)}</p>")
        elif kind < 0.85:
            parts.append(f'<p class="{rng.choice(MISLEADING)}">{_text(rng, most)}</p>')
        elif kind < 0.9:
            parts.append("<ul>" + "".join(f"<li>{_text(rng, 12)}</li>" for _ in range(rng.randint(2, 6))) + "</ul>")
        elif kind < 0.95:
            parts.append(f"<blockquote><p>{_text(rng, 40)}</p></blockquote><h2>{_text(rng, 6)}</h2>")
        elif len(parts) > 1:
            parts.append(_other(rng, rng.choice(OTHER[4:])))
    return "".join(parts) or f"<p>{_text(rng, 300)}</p>"


def page(rng: Random) -> str:
    """A page whose elements say in ``data-kept`` whether they and what they hold are main text.

    Most pages wrap their main text in an element of its own. In some it
    stands in the body or an unnamed element among the rest, and some are laid
    out as a table.
    """
    most = rng.choice([0, 4, 4, 4])
    before, after = ([_other(rng, rng.choice(OTHER)) for _ in range(rng.randint(0, most))] for _ in range(2))
    if rng.random() < 0.3:
        notes = "".join(f"<div><p>{_text(rng, 60)}</p></div>" for _ in range(rng.randint(1, 8)))
        after.insert(0, _element(rng.choice(COMMENTS), notes, 0))
    layout, main = rng.random(), _parts(rng)
    direct = int(layout < 0.2)
    if layout < 0.1:
        plain = f"{_text(rng, 200)}<br>{_text(rng, 100)}"
        main = rng.choice([main, main, plain, f"<h1>{_text(rng, 10)}</h1><div>{_text(rng, 200)}</div>"])
    elif layout < 0.2:
        main = f"<div>{main}</div>"
    elif layout < 0.3:
        links = "<br>".join(f'<a href="/">{_text(rng, 3)}</a>' for _ in range(rng.randint(1, 9)))
        cells = [f'<td data-kept="0">{links}</td>', f'<td data-kept="1">{main}</td>']
        main = f"<table><tr>{''.join(cells if rng.random() < 0.7 else cells[::-1])}</tr></table>"
    else:
        main = _element(rng.choice(MAIN), main, 1)
    body = "".join([*before, main, *after])
    for _ in range(rng.randint(0, 2)):
        body = f"<div>{body}</div>"
    return f'<html><head><title>{_text(rng, 8)}</title></head><body data-kept="{direct}">{body}</body></html>'
