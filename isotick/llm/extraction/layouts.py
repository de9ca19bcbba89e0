"""Generate labelled training pages by filling common website layouts with words from the corpus.

Crawled pages are unlabelled. In synthetic pages the label of each block is known, because main text
is marked as it is generated. Main text and boilerplate share the same vocabulary, so the network
has to rely on structure and context, and generalizes to any language.
"""

import random
import string
from collections.abc import Sequence
from html import escape
from typing import NamedTuple

MAIN_TEXT_MARKER = "\ue000"


class BoilerplateSection(NamedTuple):
    """The typical tags, class names and stock phrases of a non-article page section."""

    tags: str
    names: str
    phrases: str


MENU = BoilerplateSection(
    "nav nav div",
    "nav navbar navigation menu breadcrumb breadcrumbs crumbs pagination pager tags toolbar links",
    "Home|About|Contact|News|Log in|Next page|Skip to content",
)
HEADER = BoilerplateSection(
    "header div", "masthead banner topbar brand logo site-header", "Welcome|Search"
)
FOOTER = BoilerplateSection(
    "footer footer div",
    "footer foot site-footer copyright legal colophon contentinfo imprint",
    "© All rights reserved.|Privacy policy|Terms of use",
)
SIDEBAR = BoilerplateSection(
    "aside aside div section",
    "sidebar side widget related recommended popular trending complementary rail teaser",
    "Related articles|Most read|You may also like|Read more",
)
NOTICE = BoilerplateSection(
    "div div section dialog",
    "cookie cookies consent gdpr notice alert modal popup overlay paywall share sharing social",
    "We use cookies to improve your experience.|Accept all cookies|Share this article",
)
ADVERT = BoilerplateSection(
    "div div aside",
    "ad ads advert advertisement advertising adsbygoogle sponsor sponsored promo promotion",
    "Advertisement|Sponsored|Buy now",
)
FORM = BoilerplateSection(
    "form",
    "newsletter subscribe signup login search form",
    "Subscribe to our newsletter|Your email address|Sign up",
)
COMMENTS = BoilerplateSection(
    "section div",
    "comments comments comment discussion replies reply responses disqus thread feedback",
    "Comments|Leave a reply|Reply|says:|wrote:",
)
MAIN_NAMES = (
    "content main post entry story article text body prose article-body post-content"
)
WRAPPER_NAMES = (
    "page wrapper wrap container layout row col inner site grid box block section"
)
# Class names of wrappers that contain the article but are named after adjacent boilerplate.
LAYOUT_NAMES = (
    "has-sidebar with-sidebar content-sidebar-wrap no-ads has-comments comments-open"
)


class SyntheticPageGenerator:
    """Generates random HTML pages from ``words``, deterministically for a given ``seed``."""

    def __init__(self, words: Sequence[str], seed: int):
        self._random = random.Random(seed)
        self._words = [
            escape(word.replace(MAIN_TEXT_MARKER, "")) or "-" for word in words
        ]
        self._words = self._words or [self._gibberish() for _ in range(500)]
        self._has_tags = self._has_names = True

    def page(self) -> str:
        """Generate a page in which every main text block contains ``MAIN_TEXT_MARKER``."""
        self._has_tags, self._has_names = self._chance(0.6), self._chance(0.8)
        if self._chance(0.04):
            return self._article() if self._chance(0.5) else self._article_body()
        if self._chance(0.08):
            return self._table_page()
        if self._chance(0.2):
            return self._semantic_page()
        before = self._some({NOTICE: 0.3, HEADER: 0.5, MENU: 0.9, ADVERT: 0.5})
        middle = self._some({SIDEBAR: 0.2, MENU: 0.1})
        middle += self._article() if self._chance(0.96) else ""
        middle += self._some({COMMENTS: 0.5, SIDEBAR: 0.4, ADVERT: 0.2, FORM: 0.2})
        after = self._some({FORM: 0.1, FOOTER: 0.9, NOTICE: 0.2})
        if self._chance(0.5):
            names = (
                LAYOUT_NAMES if self._chance(0.2) else f"{WRAPPER_NAMES} main content"
            )
            middle = self._element("main div", names, middle)
        return before + middle + after

    def _semantic_page(self) -> str:
        """Generate a page with all main text, however short, inside an ``article`` element."""
        self._has_tags = True
        before = self._some({HEADER: 0.3, MENU: 0.9, ADVERT: 0.7})
        after = self._some({SIDEBAR: 0.2, FOOTER: 0.9})
        if self._chance(0.3):
            after = (
                self._element("div section", self._gibberish(), self._comments())
                + after
            )
        body = self._main("p", 3) if self._chance(0.25) else self._article_body()
        title = self._main("h1", self._random.choice((2, 12))) * self._chance(0.8)
        return f"{before}<article>{title}{body}</article>{after}"

    def _table_page(self) -> str:
        """Generate a page with a legacy table-based layout."""

        def render_cells(*sections: BoilerplateSection) -> str:
            return "".join(
                f"<td>{self._content(section)}"
                for section in sections
                if self._chance(0.7)
            )

        article = self._main("h1 h2", 12) * self._chance(0.7) + self._article_body()
        rows = (
            render_cells(HEADER),
            f"{render_cells(MENU)}<td>{article}{render_cells(SIDEBAR)}",
            render_cells(FOOTER),
        )
        return f"<table><tr>{'<tr>'.join(rows)}</table>{self._some({FOOTER: 0.4})}"

    def _article(self) -> str:
        title = self._main("h1 h1 h1 h2", 12) if self._chance(0.75) else ""
        if self._chance(0.2):
            title = self._element(
                "header div", "title headline entry-header post-header", title
            )
        body = self._article_body()
        if self._chance(0.3):
            body = self._element("div section", MAIN_NAMES, body)
        if self._has_names:
            body += self._some(
                {NOTICE: 0.15, SIDEBAR: 0.15, FOOTER: 0.15, COMMENTS: 0.25}
            )
        names = "" if self._has_tags and self._chance(0.5) else MAIN_NAMES
        return self._element(
            "article article article main section", names, title + body
        )

    def _article_body(self) -> str:
        tag, parts = self._pick("p p p p p div br"), []
        template = (
            self._element("div section", WRAPPER_NAMES, "{}")
            if self._chance(0.15)
            else "{}"
        )
        for _ in range(self._random.choice((1, 1, 2, 3, 4, 6, 8, 12, 24))):
            text = self._main(
                "" if tag == "br" else tag, self._random.choice((3, 30, 60, 90))
            )
            parts.append(template.format(text + "<br>" * (tag == "br")))
            if self._chance(0.2):
                parts.append(self._wrapped(self._insert(), 0.15))
            if self._has_names and self._chance(0.15):
                sections = ADVERT, ADVERT, NOTICE, SIDEBAR, FORM, MENU
                parts.append(
                    self._furniture(self._random.choice(sections), is_inset=True)
                )
        return "".join(parts)

    def _insert(self) -> str:
        """Generate a non-paragraph article element, such as a heading, list or table."""
        item_range = range(self._random.randint(2, 4))
        match self._pick("heading heading list quote table figure section"):
            case "heading":
                return self._main("h2 h2 h3 h4 pre blockquote", 8)
            case "list":
                return self._tag(
                    "ul ol", "".join(self._main("li", 14) for _ in item_range)
                )
            case "quote":
                return self._tag("blockquote", self._main("p", 40))
            case "table":
                rows = (
                    self._main("th td", 3) + self._main("td", 6) for _ in item_range
                )
                return self._tag("table", "".join(self._tag("tr", row) for row in rows))
            case "figure":
                return self._tag("figure", "<img src=x>" + self._main("figcaption", 12))
        return self._tag(
            "section", self._main("h2", 6) + self._main("p", 60) + self._main("p", 60)
        )

    def _main(self, tags: str, max_words: int) -> str:
        text = MAIN_TEXT_MARKER + self._prose(max_words)
        if self._chance(0.03):
            text = MAIN_TEXT_MARKER + self._phrase(
                self._random.choice((FOOTER, NOTICE, SIDEBAR))
            )
        if self._chance(0.15):
            text = self._tag("b b i em strong span code", text)
        elif max_words > 20 and self._chance(0.2):
            text += f" {self._link(self._prose(4))} {self._prose(20)}"
        return self._tag(tags, text) if tags else text

    def _some(self, probabilities: dict[BoilerplateSection, float]) -> str:
        sections = [
            section for section, prob in probabilities.items() if self._chance(prob)
        ]
        if self._chance(0.3):
            self._random.shuffle(sections)
        return "".join(map(self._furniture, sections))

    def _furniture(self, section: BoilerplateSection, is_inset: bool = False) -> str:
        """Generate a boilerplate section.

        Inside an article, often only its class name distinguishes it from a regular paragraph.
        """
        if is_inset and self._chance(0.6):
            content = (
                self._prose(50)
                if self._chance(0.4)
                else self._tag("p", self._prose(70))
            )
        else:
            content = self._content(section)
        return self._element(
            section.tags,
            section.names,
            content,
            is_named=is_inset or section is COMMENTS,
        )

    def _content(self, section: BoilerplateSection) -> str:
        def sample_text(max_words: int) -> str:
            return (
                self._phrase(section) if self._chance(0.25) else self._prose(max_words)
            )

        def render_links(max_words: int) -> str:
            links = [
                self._link(sample_text(max_words))
                for _ in range(self._random.randint(1, 6))
            ]
            if self._chance(0.3):
                return " | ".join(links)
            return self._tag("ul", "".join(self._tag("li", link) for link in links))

        heading = self._tag("h2 h3 h4", sample_text(4)) if self._chance(0.5) else ""
        if section is MENU:
            return render_links(2)
        if section is COMMENTS:
            return heading + self._comments()
        if section is HEADER:
            return self._tag("h1 div p", sample_text(6)) + (
                render_links(2) if self._chance(0.5) else ""
            )
        if section is SIDEBAR:
            teasers = [
                self._tag("p", sample_text(60))
                for _ in range(self._random.randint(0, 3))
            ]
            if self._has_tags and self._chance(0.2):
                teasers = [self._tag("article", teaser) for teaser in teasers]
            return (
                heading
                + "".join(teasers)
                + render_links(9) * (not teasers or self._chance(0.5))
            )
        return self._random.choice(
            (
                sample_text(40),
                self._tag("p", sample_text(50)),
                self._link(sample_text(12)),
            )
        )

    def _comments(self) -> str:
        tag = self._pick("div div li article")
        body_tag = self._pick("p p div")
        has_authors = not self._has_names or self._chance(0.6)
        names = self._random.choice(("comment", "item", "post", ""))
        omit_wrapper = not has_authors and self._chance(0.5)
        comments = []
        for _ in range(self._random.randint(1, 6)):
            author = self._tag("div h4 b span", self._prose(3)) if has_authors else ""
            body = self._tag(body_tag, self._prose(80))
            comments.append(
                body if omit_wrapper else self._element(tag, names, author + body)
            )
        return "".join(comments)

    def _element(
        self, tags: str, names: str, content: str, is_named: bool = False
    ) -> str:
        """Render an element, with a semantic tag and class name only if this page uses them."""
        tag = self._pick(tags) if self._has_tags or tags == "form" else "div"
        if tag in ("nav", "aside", "footer", "form") and self._chance(0.6):
            return self._tag(tag, content)
        if tag == "form" and self._has_names and self._chance(0.7):
            tag = "div"
        is_named = names and self._has_names and (is_named or self._chance(0.85))
        classes = [self._pick(names)] if is_named else []
        if self._chance(0.3):
            classes.append(
                self._gibberish() if self._chance(0.5) else self._pick(WRAPPER_NAMES)
            )
        return f'<{tag} class="{" ".join(classes)}">{content}</{tag}>'

    def _wrapped(self, content: str, probability: float) -> str:
        return (
            self._element("div", WRAPPER_NAMES, content)
            if self._chance(probability)
            else content
        )

    def _prose(self, max_words: int) -> str:
        start = self._random.randrange(len(self._words))
        text = " ".join(self._words[start : start + self._random.randint(1, max_words)])
        return text + "." * self._chance(0.9 if max_words > 20 else 0.4)

    def _phrase(self, section: BoilerplateSection) -> str:
        return self._random.choice(section.phrases.split("|"))

    def _tag(self, tags: str, content: str) -> str:
        tag = self._pick(tags)
        return f"<{tag}>{content}</{tag}>"

    def _link(self, text: str) -> str:
        return f'<a href="#">{text}</a>'

    def _gibberish(self) -> str:
        return "".join(self._random.choices(string.ascii_lowercase, k=5))

    def _pick(self, options: str) -> str:
        return self._random.choice(options.split())

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
