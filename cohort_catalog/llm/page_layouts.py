"""Synthetic training pages for unlabelled corpora: filler-text articles in randomly generated site layouts.

The extraction model uses structure, lengths and names rather than wording, so these pages train it on
common ways of building sites, from semantic markup to unnamed containers and layout tables.
"""

from __future__ import annotations

from random import Random

from cohort_catalog.llm.page_features import PURPOSE_KEYWORDS

_FILLER_WORDS = "amet dolor elit enim labore magna minim nisi quis sed tempor ut veniam consectetur".split()
_NEUTRAL_NAMES = "wrap wrapper container row col inner box page layout c1 x7".split()
_MISLEADING_NAMES = (
    "has-sidebar with-nav no-ads header-fixed comments-open sidebar-right".split()
)


def compose_page(seed: int) -> tuple[str, str]:
    """Generate a page and return its HTML and its main text, with one block per line."""
    generator = _LayoutGenerator(seed)
    return generator.page(), "\n".join(generator.main_text)


class _LayoutGenerator:
    def __init__(self, seed: int):
        self.main_text: list[str] = []
        self._random = Random(seed)
        self._style = self._pick(
            "semantic", "semantic", "named", "named", "anonymous", "anonymous"
        )
        self._marks_article = self._chance(0.3)

    def page(self) -> str:
        article = self._article()
        above_article = self._some(0.15, self._menu, self._advert)
        main_column = (
            above_article
            + article
            + self._some(0.3, self._related, self._comments, self._advert)
        )
        if self._chance(0.5):
            main_column = self._box(main_column, "content", "main")
        left = self._some(0.2, self._sidebar)
        right = self._some(0.4, self._sidebar)
        if self._chance(0.1):
            cells = f"{left or self._links(2)}<td>{main_column}<td>{right}"
            rows = [
                self._some(0.5, self._header),
                cells,
                self._some(0.6, self._small_print),
            ]
            middle = f"<table>{''.join(f'<tr><td>{row}</tr>' for row in rows if row)}</table>"
        else:
            middle = self._wrapped(left + main_column + right)
        top = (
            self._some(0.3, self._notice)
            + self._some(0.6, self._header, self._menu)
            + self._some(0.4, self._advert)
        )
        bottom = self._some(0.2, self._form, self._advert) + self._some(
            0.8, self._footer
        )
        bottom += self._some(0.15, self._notice)
        body = article if self._chance(0.06) else self._wrapped(top + middle + bottom)
        class_attr = (
            f' class="{self._pick(*_MISLEADING_NAMES)}"' if self._chance(0.2) else ""
        )
        return (
            body
            if self._chance(0.1)
            else f"<html><body{class_attr}>{body}</body></html>"
        )

    def _article(self) -> str:
        title = (
            self._kept(self._pick("h1", "h1", "h1", "h1", "h2"), self._label(2, 12))
            if self._chance(0.8)
            else ""
        )
        if title and self._chance(0.2):
            title = self._box(title, "header", "header")
        tag = self._pick("p", "p", "p", "p", "p", "p", "div", "br")
        n_parts = self._pick(1, 1, 1, 1, 2, 3)
        parts = [self._part(tag) for _ in range(n_parts)]
        if n_parts > 1 or self._chance(0.25):
            sections = (
                self._box(part, self._pick("content", "unnamed"), "section")
                for part in parts
            )
            parts = [section + self._some(0.2, self._inset) for section in sections]
        ending = (
            self._some(0.2, self._comments, self._footer)
            if self._style != "anonymous"
            else ""
        )
        article_html = title + "".join(parts) + ending
        return (
            article_html
            if self._chance(0.08) and tag == "p"
            else self._box(article_html, "content", "article")
        )

    def _part(self, tag: str) -> str:
        builders = (
            self._subheading,
            self._list,
            self._quote,
            self._table,
            self._inset,
            self._inset,
        )
        blocks = [
            self._paragraph(tag) + self._some(0.07, *builders)
            for _ in range(self._pick(1, 1, 2, 3, 4, 6, 9))
        ]
        return "".join(blocks)

    def _paragraph(self, tag: str) -> str:
        text = self._prose(*self._pick((1, 8), (8, 30), (20, 70), (20, 70), (60, 160)))
        text = f"{text} All rights reserved." if self._chance(0.02) else text
        self.main_text.append(text)
        words = text.split()
        if len(words) > 5 and self._chance(0.3):
            n_link_words = self._random.randint(1, min(8, len(words) // 2))
            text = f'<a href="/">{" ".join(words[:n_link_words])}</a> {" ".join(words[n_link_words:])}'
        return f"{text}<br><br>" if tag == "br" else f"<{tag}>{text}</{tag}>"

    def _subheading(self) -> str:
        return self._kept(self._pick("h2", "h3"), self._label(1, 7))

    def _list(self) -> str:
        make_text = self._pick(self._label, self._prose)
        return f"<ul>{''.join(self._kept('li', make_text(1, 14)) for _ in self._times(2, 6))}</ul>"

    def _quote(self) -> str:
        text = self._prose(3, 40)
        return (
            f"<blockquote>{self._kept('p', text)}</blockquote>"
            if self._chance(0.4)
            else self._kept("pre", text)
        )

    def _table(self) -> str:
        rows = (
            "".join(self._kept("td", self._label(1, 4)) for _ in range(2))
            for _ in self._times(1, 4)
        )
        return f"<table>{''.join(f'<tr>{row}</tr>' for row in rows)}</table>"

    def _inset(self) -> str:
        """Generate in-article boilerplate. Plain prose always gets a class name, or it would look like article text."""
        tag = self._pick("div", "div", "p")
        named_block = (
            f'<{tag} class="{self._name("intrusion")}">{self._prose(2, 40)}</{tag}>'
        )
        aside = f"<aside>{self._paragraphs(1, 2, 60)}</aside>"
        hidden = f"<div hidden>{self._paragraphs(1, 2, 60)}</div>"
        return self._pick(
            named_block,
            named_block,
            aside,
            hidden,
            self._related(),
            self._menu(),
            self._form(),
        )

    def _header(self) -> str:
        site_name_template = self._pick(
            "<h1>{}</h1>",
            '<h1><a href="/">{}</a></h1>',
            "<div>{}</div>",
            '<a href="/">{}</a>',
            "{}",
        )
        tagline = self._paragraphs(1, 1, 14) if self._chance(0.4) else ""
        return self._box(
            site_name_template.format(self._label(1, 4))
            + tagline
            + self._some(0.5, self._menu),
            "header",
            "header",
        )

    def _menu(self) -> str:
        return self._box(self._links(2), "furniture", "nav")

    def _related(self) -> str:
        return self._box(
            f"<h3>{self._label(1, 3)}</h3>{self._links(10)}", "furniture", "aside"
        )

    def _sidebar(self) -> str:
        about = (
            f"<h3>{self._label(1, 3)}</h3>{self._paragraphs(1, 2, self._pick(25, 90))}"
        )
        inner_html = self._pick(
            about, about + self._links(6), self._related()
        ) + self._some(0.2, self._advert)
        return self._box(inner_html, "furniture", "aside")

    def _advert(self) -> str:
        sponsored = f'Sponsored: <a href="/">{self._prose(2, 12)}</a>'
        text = self._pick(self._prose(2, 25), self._paragraphs(1, 1, 30), sponsored)
        return self._box(text, "intrusion", "div")

    def _notice(self) -> str:
        text = self._pick("This site uses cookies. ", "") + self._prose(5, 40)
        return self._box(
            self._pick(text, f"<p>{text}</p>") + self._pick("", "<button>OK</button>"),
            "intrusion",
            "div",
        )

    def _form(self) -> str:
        call_to_action = self._paragraphs(1, 1, 30) if self._chance(0.6) else ""
        return f"<form>{call_to_action}<label>{self._label(1, 8)}</label><input>{self._pick('', '<button>Go</button>')}</form>"

    def _footer(self) -> str:
        return self._box(self._small_print(), "furniture", "footer")

    def _small_print(self) -> str:
        text = self._pick("© ", "© ", "") + self._pick(
            self._prose(2, 25), self._label(2, 6)
        )
        return self._pick(text, f"<p>{text}</p>") + self._pick("", self._links(3))

    def _comments(self) -> str:
        author_template = self._pick(
            "", "<b>{}</b>", "<h4>{}</h4>", '<div><a href="/">{}</a></div>'
        )
        reply_link, tag = self._pick("", '<a href="#">Reply</a>'), self._pick(
            "div", "div", "article", "li"
        )
        purpose = self._pick("comments", "comments", "unnamed")
        max_words = self._pick(30, 120)
        posts = (
            author_template.format(self._label(1, 3))
            + self._paragraphs(1, 2, max_words)
            + reply_link
            for _ in self._times(1, 5)
        )
        heading = self._pick("", "<h3>Comments</h3>", f"<h3>{self._label(1, 2)}</h3>")
        return self._box(
            heading + "".join(self._box(post, purpose, tag) for post in posts),
            "comments",
            "section",
        )

    def _box(self, inner_html: str, purpose: str, semantic_tag: str) -> str:
        use_article_tag = semantic_tag == "article" and self._marks_article
        is_semantic = (
            self._chance(0.85) if self._style == "semantic" else use_article_tag
        )
        tag = semantic_tag if is_semantic else "div"
        tag_implies_purpose = tag in ("nav", "aside", "header", "footer") or (
            purpose == "content" and tag != "div"
        )
        if (
            self._style == "anonymous"
            or purpose == "unnamed"
            or self._chance(0.7 if tag_implies_purpose else 0.03)
        ):
            return f"<{tag}>{inner_html}</{tag}>"
        return f'<{tag} class="{self._name(purpose)}">{inner_html}</{tag}>'

    def _wrapped(self, inner_html: str) -> str:
        for _ in range(self._pick(0, 0, 1, 2)):
            tag = "form" if self._chance(0.04) else "div"
            inner_html = f'<{tag} class="{self._pick(*_NEUTRAL_NAMES, *_NEUTRAL_NAMES, *_MISLEADING_NAMES)}">{inner_html}</{tag}>'
        return inner_html

    def _links(self, max_words: int) -> str:
        links = [
            f'<a href="/">{self._label(1, max_words)}</a>' for _ in self._times(2, 6)
        ]
        return self._pick(
            " | ".join(links),
            f"<ul><li>{'</li><li>'.join(links)}</li></ul>",
            "<br>".join(links),
        )

    def _paragraphs(self, min_count: int, max_count: int, max_words: int) -> str:
        return "".join(
            f"<p>{self._prose(3, max_words)}</p>"
            for _ in self._times(min_count, max_count)
        )

    def _kept(self, tag: str, text: str) -> str:
        self.main_text.append(text)
        return f"<{tag}>{text}</{tag}>"

    def _label(self, min_words: int, max_words: int) -> str:
        """Generate filler text. The first word is a random number, to keep the blocks of a page distinct."""
        words = self._random.choices(
            _FILLER_WORDS, k=self._random.randint(min_words, max_words) - 1
        )
        return " ".join([str(self._random.randrange(10**6)), *words])

    def _prose(self, min_words: int, max_words: int) -> str:
        return self._label(min_words, max_words) + ("." if self._chance(0.85) else "")

    def _name(self, purpose: str) -> str:
        return self._pick(*PURPOSE_KEYWORDS[purpose].split())

    def _some(self, probability: float, *builders) -> str:
        return "".join(build() for build in builders if self._chance(probability))

    def _times(self, min_count: int, max_count: int) -> range:
        return range(self._random.randint(min_count, max_count))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _pick(self, *choices):
        return self._random.choice(choices)
