"""Generate synthetic layouts from a page's text, with the main text labelled for training.

Crawled pages rarely have labelled DOM nodes, and those whose markup identifies the article are the
easy cases. These variants cover the harder ones: nested ``div`` layouts, uninformative or
misleading class names, adverts inside the article, and comment sections longer than the article.
"""

from html import escape
from random import Random

from fluebook.llm.dom_features import WORD_GROUPS

# Labels an element as main text if its value is "yes", and as boilerplate otherwise.
LABEL_ATTRIBUTE = "data-main-text"

_PLAIN_NAMES = (
    "box block col container grid inner item module panel row section wrap".split()
)
_MISLEADING_NAMES = ["has-sidebar", "with-ads", "nav-closed", "content-sidebar-wrap"]


class RandomLayout:
    """Generates a random HTML page from the given text blocks, which must not be empty."""

    def __init__(self, blocks: list[str], rng: Random) -> None:
        self._random, self._blocks = rng, blocks
        self._words = " ".join(blocks).split()
        self._semantic = rng.random() < 0.5
        self._named_share = rng.choice(
            [0.5, 1, 1] if self._semantic else [0, 0.8, 1, 1]
        )
        self._paragraph_tag = "p" if rng.random() < 0.85 else "div"

    def page(self) -> str:
        article = [self._article()] if self._random.random() < 0.95 else []
        if self._random.random() < 0.08:
            return "".join(article)
        main_column = [
            *self._some(0.25, self._menu, self._advert, self._notice),
            *article,
            *self._some(0.4, self._extra, self._sidebar, self._comments, self._form),
        ]
        middle = [
            self._wrapped(main_column, "main"),
            *self._some(0.4, self._sidebar, self._advert),
        ]
        self._random.shuffle(middle)
        top = self._some(0.6, self._notice, self._header, self._menu, self._advert)
        bottom = self._some(0.25, self._comments, self._form, self._notice)
        bottom += self._some(0.9, self._footer)
        if self._random.random() < 0.08:
            rows = (
                "".join(f"<td>{part}</td>" for part in row)
                for row in (top, middle, bottom)
            )
            return f"<table><tr>{'<tr>'.join(rows)}</table>"
        return self._wrapped([*top, self._wrapped(middle), *bottom])

    def _article(self) -> str:
        rng = self._random
        body = []
        for _ in range(rng.choice([1, 1, 2, 3, 5, 8, 14, 24])):
            body += self._some(
                0.06, self._subheading, self._list, self._table, self._quote
            )
            body.append(self._paragraph())
            body += self._some(0.03, self._advert, self._sidebar, self._notice)
        if rng.random() < 0.12:
            size = rng.randint(1, 3)
            sections = (
                "".join(body[start : start + size])
                for start in range(0, len(body), size)
            )
            body = [f"<section>{section}</section>" for section in sections]
        if rng.random() < 0.4:
            body = [self._element("div", "content", body, "yes")]
        title = f"<h1>{self._phrase(1, 12)}</h1>"
        if rng.random() < 0.2:
            tag = "header" if self._semantic else "div"
            byline = self._some(0.5, self._extra)
            class_name = rng.choice(["", "article-header", "entry-header"])
            title = f'<{tag} class="{class_name}">{title}{"".join(byline)}</{tag}>'
        untagged_title = f"<div>{self._phrase(1, 12)}</div>"
        head = rng.choices(
            [title, self._subheading(), untagged_title, ""], [15, 2, 2, 1]
        )
        tail = self._some(0.15, self._extra, self._comments, self._form, self._footer)
        if rng.random() < 0.15:
            return "".join(
                [*map(_label_standalone_block, filter(None, [*head, *body])), *tail]
            )
        return self._element("article", "content", [*head, *body, *tail], "yes")

    def _paragraph(self) -> str:
        text = escape(self._random.choice(self._blocks))
        tag = self._paragraph_tag
        variants = [
            f"<{tag}>{text}</{tag}>",
            f"<{tag}>{text} {self._link()}</{tag}>",
            text,
        ]
        return self._random.choices(variants, [20, 3, 1])[0]

    def _subheading(self) -> str:
        return f"<h2>{self._phrase(1, 8)}</h2>"

    def _quote(self) -> str:
        content = self._random.choice([self._paragraph(), self._phrase()])
        return f"<blockquote>{content}</blockquote>"

    def _list(self) -> str:
        return f"<ul>{''.join(f'<li>{self._phrase(1, 15)}</li>' for _ in self._few())}</ul>"

    def _table(self) -> str:
        rows = (
            f"<tr><td>{self._phrase(1, 4)}<td>{self._phrase(1, 4)}" for _ in self._few()
        )
        return f"<table>{''.join(rows)}</table>"

    def _links(self) -> str:
        links = [self._link() for _ in self._few(7)]
        return self._random.choice(
            [f"<ul><li>{'<li>'.join(links)}</ul>", " | ".join(links)]
        )

    def _menu(self) -> str:
        return self._element("nav", "menu", [self._links()])

    def _header(self) -> str:
        tag = self._random.choice(["div", "div", "p", "h1", "h2"])
        site_name = f"<{tag}>{self._phrase(1, 4)}</{tag}>"
        return self._element(
            "header", "edge", [site_name, *self._some(0.5, self._links, self._remark)]
        )

    def _footer(self) -> str:
        footer_text = self._random.choice([self._remark(), f"&copy; {self._phrase()}"])
        return self._element(
            "footer", "edge", [footer_text, *self._some(0.5, self._links)]
        )

    def _sidebar(self) -> str:
        children = self._some(
            0.6, self._subheading, self._links, self._remark, self._paragraph
        )
        return self._element(
            "aside", "side", [self._wrapped(children)], or_else=[self._links()]
        )

    def _advert(self) -> str:
        children = [self._remark(), *self._some(0.3, self._link)]
        return self._element("div", "advert", children, or_else=[self._link()])

    def _notice(self) -> str:
        children = [
            self._remark(),
            *self._some(0.4, self._link, lambda: "<button></button>"),
        ]
        return self._element(
            "div", "notice", children, or_else=[*children, "<button></button>"]
        )

    def _extra(self) -> str:
        children = [self._random.choice([self._links(), self._phrase(2, 6)])]
        return self._element("div", "extra", children, or_else=[self._links()])

    def _form(self) -> str:
        return f'<form {LABEL_ATTRIBUTE}="no">{self._remark()}<input></form>'

    def _comments(self) -> str:
        tag = self._random.choice(["article", "div", "li"])
        group = "comment"
        comments = self._some(0.6, self._subheading)
        for _ in self._few(6):
            body = self._random.choice([self._paragraph(), self._remark()])
            body = self._random.choice([body, self._element("div", "content", [body])])
            children = [
                *self._some(0.6, lambda: f"<div>{self._phrase(1, 3)}</div>"),
                body,
            ]
            comments.append(
                self._random.choice(
                    [self._element(tag, group, children), "".join(children)]
                )
            )
        with_authors = (
            f"<div><div>{self._phrase(1, 3)}</div>{comment}</div>"
            for comment in comments
        )
        return self._element(
            "div", group, comments, or_else=[self._subheading(), *with_authors]
        )

    def _element(
        self,
        tag: str,
        group: str,
        children: list[str],
        label: str = "no",
        or_else: list | None = None,
    ) -> str:
        """Render a labelled element.

        If both the tag and the class name are generic, ``or_else`` replaces ``children`` if given.
        """
        rng = self._random
        tag = tag if self._semantic and rng.random() < 0.85 else "div"
        class_name = rng.choice(_PLAIN_NAMES)
        if rng.random() < self._named_share:
            prefix = rng.choice(
                [
                    class_name,
                    class_name,
                    class_name,
                    *WORD_GROUPS["content"].split()[:2],
                ]
            )
            class_name = f"{prefix}-{rng.choice(WORD_GROUPS[group].split())}"
        elif tag == "div" and or_else is not None:
            children = or_else
        return f'<{tag} class="{class_name}" {LABEL_ATTRIBUTE}="{label}">{"".join(children)}</{tag}>'

    def _wrapped(self, children: list[str], landmark: str = "div") -> str:
        html = "".join(children)
        class_names = [
            *_PLAIN_NAMES,
            *(["content", *_MISLEADING_NAMES] if self._named_share else []),
        ]
        for tag in [landmark if self._semantic else "div", "div"][
            : self._random.randrange(3)
        ]:
            html = f'<{tag} class="{self._random.choice(class_names)}">{html}</{tag}>'
        return html

    def _remark(self) -> str:
        return self._random.choice(["{}", "<p>{}</p>"]).format(self._phrase())

    def _link(self) -> str:
        return f'<a href="/">{self._phrase(1, self._random.choice([2, 8]))}</a>'

    def _phrase(self, min_words: int = 2, max_words: int = 40) -> str:
        start = self._random.randrange(len(self._words))
        end = start + self._random.randint(min_words, max_words)
        return escape(" ".join(self._words[start:end]))

    def _few(self, max_count: int = 4) -> range:
        return range(self._random.randint(1, max_count))

    def _some(self, probability: float, *builders) -> list[str]:
        return [build() for build in builders if self._random.random() < probability]


def _label_standalone_block(block: str) -> str:
    """Label an article block as main text when it has no parent element to carry the label."""
    element = block if block.startswith("<") else f"<p>{block}</p>"
    return element.replace(">", f' {LABEL_ATTRIBUTE}="yes">', 1)
