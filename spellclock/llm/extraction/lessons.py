"""Generate training data without manual annotation, using weak labels from semantic markup and synthetic pages."""

import string
from random import Random

from spellclock.llm.extraction.blocks import (
    BOILERPLATE_BY_REGION,
    BOILERPLATE_NAMES,
    MAIN_CONTENT_NAMES,
    Block,
    parse_blocks,
    path_bits,
)

MAX_LINK_SHARE = 0.9

_ARTICLE, _MAIN, _HEADLINE, _HEADER = (
    path_bits([name]) for name in ("<article>", "<main>", "<h1>", "header")
)
_CLUTTER = path_bits(BOILERPLATE_NAMES)
_SUBHEADING = path_bits(["<h2>", "<h3>", "<h4>"])

# Maps each page region to its semantic tag and typical phrases.
_REGIONS = {
    "article": ("article", ()),
    "advert": ("div", ("Advertisement", "Sponsored")),
    "comments": ("section", ("Comments", "Leave a reply", "Reader comments")),
    "footer": ("footer", ("Copyright ©", "© All rights reserved.", "Privacy Terms")),
    "form": (
        "form",
        ("Subscribe to our newsletter", "Sign up", "Your email", "Search"),
    ),
    "header": ("header", ("Welcome", "Log in")),
    "menu": ("nav", ("Home", "About", "Contact")),
    "notice": ("div", ("We use cookies.", "Accept cookies")),
    "share": ("div", ("Share this", "Related articles", "Read more")),
    "sidebar": ("aside", ("Popular", "Related", "Categories", "Archive")),
}
# Boilerplate regions that can also appear inside an article, and tag pairs for quotes, code and captions.
_INSERTED_REGIONS = (
    "advert",
    "comments",
    "footer",
    "form",
    "notice",
    "share",
    "sidebar",
)
_QUOTE_TAGS = (
    ("blockquote", "p"),
    ("blockquote", "i"),
    ("pre", "code"),
    ("figure", "figcaption"),
)


def labels_from_markup(blocks: list[Block]) -> list[bool] | None:
    """Label each block as main content or not. Return None if no `article` or `main` element has main content.

    Also return None if that element contains a linked subheading, which suggests teasers for other articles.
    """

    def is_content(block: Block) -> bool:
        boilerplate_bits = block.path & _CLUTTER
        return (
            boilerplate_bits in (0, _HEADER)
            if block.path & _HEADLINE
            else not boilerplate_bits and block.link_share < MAX_LINK_SHARE
        )

    for container in (_ARTICLE, _MAIN):
        labels = [
            bool(block.path & container) and is_content(block) for block in blocks
        ]
        if any(labels):
            subheadings = (
                block
                for block in blocks
                if block.path & container and block.path & _SUBHEADING
            )
            return (
                None
                if any(block.link_share >= MAX_LINK_SHARE for block in subheadings)
                else labels
            )
    return None


def practice_page(seed: int) -> tuple[list[Block], list[bool]]:
    """Generate a synthetic page and return its blocks and their main content labels."""
    page = SyntheticPage(Random(seed))
    blocks = parse_blocks(page.html)
    return blocks, [block.text in page.main_texts for block in blocks]


class SyntheticPage:
    """A random page of filler text whose regions are marked by semantic tags, by class names, or not at all.

    Attributes:
        html: the generated HTML.
        main_texts: the text of each main content block.
    """

    def __init__(self, rng: Random, style: str | None = None) -> None:
        self._random = rng
        self._style = style or rng.choice(("tags", "names", "bare", "bare"))
        self._vocabulary = [
            "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
            for _ in range(60)
        ]
        self.main_texts: list[str] = []
        main_column = self._region("article", self._article()) + self._some(
            share=0.3, advert=0.2, comments=0.5, form=0.2
        )
        main_column += self._teasers() if self._chance(0.12) else ""
        columns = [self._wrapped(main_column), self._some(sidebar=0.6)]
        rng.shuffle(columns)
        table_layout = f"<table><tr><td>{'<td>'.join(columns)}</table>"
        middle = table_layout if self._chance(0.1) else self._wrapped("".join(columns))
        top = self._some(notice=0.3, header=0.7, menu=0.8, advert=0.4)
        bottom = self._some(footer=0.85, notice=0.15)
        body = self._wrapped(
            main_column if self._chance(0.08) else top + middle + bottom
        )
        self.html = body if self._chance(0.1) else f"<html><body>{body}</body></html>"

    def _article(self) -> str:
        rng = self._random
        paragraph_tag = "div" if self._chance(0.15) else "p"
        headline = (
            self._main("h1" if self._chance(0.85) else "h2", self._words(2, 10))
            if self._chance(0.85)
            else ""
        )
        parts = [self._main(paragraph_tag, self._prose(120))]
        for _ in range(int(rng.expovariate(1 / 5))):
            kind = rng.choices(
                ("prose", "heading", "list", "table", "quote", "insert"),
                (12, 2, 1, 0.4, 1, 2),
            )[0]
            if kind == "heading":
                parts.append(
                    self._main(rng.choice(("h2", "h3", "h4")), self._words(1, 8))
                )
            elif kind == "list":
                items = "".join(
                    self._main("li", self._words(1, 16))
                    for _ in range(rng.randint(2, 5))
                )
                parts.append("<{0}>{1}</{0}>".format(rng.choice(("ul", "ol")), items))
            elif kind == "table":
                rows = (
                    "".join(self._main(cell_tag, self._words(1, 4)) for _ in range(2))
                    for cell_tag in ("th", "td", "td")
                )
                parts.append(f"<table><tr>{'<tr>'.join(rows)}</table>")
            elif kind == "quote":
                outer_tag, inner_tag = rng.choice(_QUOTE_TAGS)
                parts.append(
                    f"<{outer_tag}>{self._main(inner_tag, self._prose(40))}</{outer_tag}>"
                )
            elif kind == "insert" and self._style != "bare":
                parts.append(self._clutter(rng.choice(_INSERTED_REGIONS)))
            if kind in ("prose", "heading") or self._chance(0.6):
                parts.append(self._main(paragraph_tag, self._prose(120)))
        if self._style != "bare" and self._chance(0.2):
            parts = [self._wrapped(self._wrapped(part, 1)) for part in parts]
        use_header_tag = headline and self._style == "tags" and self._chance(0.25)
        return (
            f"<header>{headline}</header>" if use_header_tag else headline
        ) + self._wrapped("".join(parts), 0.25)

    def _main(self, tag: str, text: str) -> str:
        self.main_texts.append(text)
        words = text.split()
        if len(words) > 5 and self._chance(0.3):
            link_index = self._random.randrange(len(words))
            words[link_index] = f'<a href="/">{words[link_index]}</a>'
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def _some(self, **probabilities: float) -> str:
        """Generate each boilerplate region with its given probability. Some are left unmarked in every markup style."""
        regions = [
            region
            for region, probability in probabilities.items()
            if self._chance(probability)
        ]
        return "".join(
            self._clutter(region, is_marked=self._chance(0.8)) for region in regions
        )

    def _clutter(self, region: str, is_marked: bool = True) -> str:
        rng = self._random
        phrase = (
            rng.choice(_REGIONS[region][1]) if self._chance(0.6) else self._words(1, 3)
        )
        heading = "<{0}>{1}</{0}>".format(
            rng.choice(("h2", "h3", "h4")), phrase
        ) * self._chance(0.7)
        text = f"{phrase} {self._prose(100 if is_marked and self._style != 'bare' else 30)}"
        if region == "comments":
            content = heading + "".join(
                self._comment() for _ in range(rng.randint(1, 4))
            )
        elif region == "header":
            content = "<{0}>{1}</{0}>".format(rng.choice(("h1", "div", "a")), phrase)
            content += self._links() * self._chance(0.5)
        elif region == "menu":
            content = self._links()
        elif region in ("share", "sidebar"):
            content = heading + rng.choice(
                (self._links(), self._links() + f"<p>{text}</p>", f"<p>{text}</p>")
            )
        else:
            content = rng.choice(
                (text, f"<p>{text}</p>")
            ) + self._links() * self._chance(0.3)
        return self._region(region, content) if is_marked else self._wrapped(content, 1)

    def _teasers(self) -> str:
        card_template = '<{0}><h3><a href="/">{1}</a></h3><p>{2}</p></{0}>'
        tag = "article" if self._style == "tags" else "div"
        count = self._random.randint(2, 4)
        return self._wrapped(
            "".join(
                card_template.format(tag, self._words(3, 8), self._prose(25))
                for _ in range(count)
            ),
            1,
        )

    def _comment(self) -> str:
        author_template = self._random.choice(
            (
                "",
                '<div><a href="/">{}</a> says:</div>',
                "<b>{}</b>",
                "<h4>{} wrote</h4>",
            )
        )
        return f"<div>{author_template.format(self._words(1, 2))}<p>{self._prose(50)}</p></div>"

    def _links(self) -> str:
        links = [
            f'<a href="/">{self._words(1, 4)}</a>'
            for _ in range(self._random.randint(1, 6))
        ]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._chance(0.6)
            else f"<div>{' | '.join(links)}</div>"
        )

    def _region(self, region: str, content: str) -> str:
        tag = _REGIONS[region][0]
        class_names = BOILERPLATE_BY_REGION.get(region, " ".join(MAIN_CONTENT_NAMES))
        if (
            self._style == "bare"
            or self._style == "names"
            and region == "article"
            and self._chance(0.3)
        ):
            return self._wrapped(content, 1)
        if self._style == "tags" and tag not in ("div", "section"):
            tags = (
                self._random.choice((["article"], ["main"], ["article", "main"]))
                if region == "article"
                else [tag]
            )
            for tag in tags:
                content = f"<{tag}>{content}</{tag}>"
            return content
        tag = tag if self._style == "tags" else "div"
        return f'<{tag} class="{self._random.choice(class_names.split())}">{content}</{tag}>'

    def _wrapped(self, content: str, probability: float = 0.4) -> str:
        tag = "section" if self._chance(0.15) else "div"
        class_name = self._words(1, 1) * self._chance(0.7)
        return (
            f'<{tag} class="{class_name}">{content}</{tag}>'
            if self._chance(probability)
            else content
        )

    def _prose(self, max_words: int) -> str:
        return self._words(
            1, max_words if self._chance(0.85) else 6
        ) + "." * self._chance(0.9)

    def _words(self, min_words: int, max_words: int) -> str:
        """Generate filler text. The first word is a fresh random string, to avoid duplicate blocks within a page."""
        first_word = "".join(
            self._random.choices(string.ascii_lowercase, k=self._random.randint(4, 8))
        )
        return " ".join(
            [
                first_word,
                *self._random.choices(
                    self._vocabulary, k=self._random.randint(min_words, max_words) - 1
                ),
            ]
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
