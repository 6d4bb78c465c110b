"""Generate labelled training pages by rendering known articles in common page layouts.

Only pages with semantic markup can be labelled automatically, and a crawl may have few templates.
A model trained on those alone would not generalize to comment threads or pages of plain `div`s.
"""

from collections.abc import Iterator, Sequence
from html import escape
from random import Random

# Synthetic articles, so that pages can be generated even without labelled input.
SAMPLE_ARTICLES = [
    [
        "The harbour opens a second ferry line",
        "From next spring a second ferry will cross the bay. The council agreed to the plan after"
        " a year of talks with the islanders, who have long asked for an evening connection.",
        "What changes for commuters",
        "Boats will leave every half hour, and tickets stay valid on both lines.",
        "Work on the new pier begins in March. It should take about five months.",
    ],
    [
        "How to keep a sourdough starter alive",
        "A starter needs flour, water and a little patience. Feed it once a day at room"
        " temperature, or once a week in the fridge, and pour off what you don't need.",
        "If it smells sharp, it is hungry.",
        "What you pour off need not go to waste: stir it into pancake batter or cookie dough, or"
        " spread it thinly on a tray, let it dry for two days and keep the flakes as a reserve.",
        "100 g flour",
        "100 g water",
        "Bake when it has doubled in size and a spoonful floats in water. Rye flour speeds it up.",
    ],
]
GENERIC_TAGS = ["div", "section", "td"]
# Maps each boilerplate role to its possible container tags and content templates.
BOILERPLATE_TEMPLATES = {
    "menu": (
        ["nav", 'div class="menu"', 'div role="navigation"', *GENERIC_TAGS],
        ["<ul>{items}</ul>", "{links}", "<p>{links}</p>"],
    ),
    "header": (
        ["header", 'div id="masthead"'],
        ["<h1>{words}</h1><p>{sentence}</p>", "{link}"],
    ),
    "notice": (
        ['div class="cookie-notice"', 'div role="alert"', *GENERIC_TAGS],
        ["<p>This site uses cookies. {sentence}</p>", "Sign in to read more."],
    ),
    "advert": (['div class="ad"', 'p class="sponsored"'], ["{sentence}", "{link}"]),
    "sidebar": (
        ["aside", 'div class="sidebar"'],
        [
            "<h3>{words}</h3><p>{sentence}</p>",
            "<article><h2>{words}</h2><p>{sentence}</p></article>",
        ],
    ),
    "related": (
        ['section class="related"', "div", "span"],
        ["<h3>Related</h3><ul>{items}</ul>"],
    ),
    "sharing": (
        ['div class="share"', 'ul class="tags"'],
        ["{links}", "{items}", "{words}"],
    ),
    "form": (
        ["form", 'div class="newsletter"'],
        ["<p>{sentence}</p><label>{words}</label>"],
    ),
    "comments": (
        ['section id="comments"', 'div class="comment-list"', "div", "span"],
        [
            "<h2>3 comments</h2><div><b>{words}</b><p>{sentence}</p></div><div>{sentence}</div>",
            "<h3>Comments</h3><ol><li><p>{sentence}</p></li><li><p>{sentence}</p></li></ol>",
            "<h3>Comments</h3><p>{sentence}</p><p>{sentence}</p>",
        ],
    ),
    "reply": (
        ['div class="comment"', 'article class="reply"'],
        ["<p>{sentence}</p>", "{sentence}"],
    ),
    "footer": (
        ["footer", 'div id="footer"', *GENERIC_TAGS],
        ["&copy; {words}. {sentence}", "<p>{links}</p><p>All rights reserved.</p>"],
    ),
}
ROLES_BEFORE_ARTICLE = ["notice", "header", "menu", "advert"]
ROLES_WITHIN_ARTICLE = ["advert", "sidebar", "form"]
ROLES_AT_ARTICLE_END = ["sharing", "related", "comments", "reply"]
ROLES_AFTER_ARTICLE = ["sidebar", "related", "form", "comments", "menu"]
WRAPPERS = ["div", "div", "main", 'div id="content"']
ARTICLE_CONTAINERS = ["article", "main", 'div class="post-content"', *GENERIC_TAGS]
PARAGRAPH_TEMPLATES = [
    *["<p>{}</p>"] * 4,
    "<ul><li>{}</li></ul>",
    "<blockquote><p>{}</p></blockquote>",
    "<table><tr><td>{}</td></tr></table>",
    "<pre>{}</pre>",
    "<div>{}</div>",
    "<section>{}</section>",
    "<figure><figcaption>{}</figcaption></figure>",
    "<dl><dd>{}</dd></dl>",
    "{}<hr>",
]
MAX_PARAGRAPHS = 12


def generate_synthetic_pages(
    articles: Sequence[Sequence[str]], count: int
) -> Iterator[tuple[str, str]]:
    """Yield `count` (html, main text) pairs. The output is deterministic for the same articles."""
    rng, articles = Random(0), [*SAMPLE_ARTICLES, *filter(None, articles)]
    sentences = [line[:300].strip() for article in articles for line in article[1:]]

    def sample_words() -> str:
        first_words = rng.choice(sentences).split()[: rng.randint(1, 4)]
        return escape(" ".join(first_words).strip(".").title())

    def render_link() -> str:
        return f'<a href="/">{sample_words()}</a>'

    def render_boilerplate(roles: list[str], probability: float) -> str:
        return "".join(
            render_element(*BOILERPLATE_TEMPLATES[role])
            for role in roles
            if rng.random() < probability
        )

    def render_element(tags: list[str], templates: list[str]) -> str:
        content = rng.choice(templates).format(
            words=sample_words(),
            sentence=f"{sample_words()} {escape(rng.choice(sentences))}",
            link=render_link(),
            links=" | ".join(render_link() for _ in range(4)),
            items="".join(f"<li>{render_link()}</li>" for _ in range(4)),
        )
        return _wrap_in_tag(rng.choice(tags), content)

    def render_paragraph(line: str, default_template: str, container: str) -> str:
        first, *rest = map(escape, line.split(" "))
        if len(rest) < 6 and rng.random() < 0.3:
            return _wrap_in_tag(rng.choice(["h2", "h3", "h4", "li"]), escape(line))
        if container not in GENERIC_TAGS and rng.random() < 0.05:
            return default_template.format(f'<a href="/">{escape(line)}</a>')
        first = (
            f'<a href="/">{first}</a>'
            if len(rest) > 3 and rng.random() < 0.3
            else first
        )
        template = rng.choice(
            [default_template, default_template, rng.choice(PARAGRAPH_TEMPLATES)]
        )
        return template.format(" ".join([first, *rest]))

    for _ in range(count):
        pool = rng.choice([SAMPLE_ARTICLES, articles])
        headline, *lines = rng.choice(pool)[:MAX_PARAGRAPHS]
        default_template, container = rng.choice(PARAGRAPH_TEMPLATES), rng.choice(
            ARTICLE_CONTAINERS
        )
        rng.shuffle(lines)
        body = "".join(
            render_boilerplate(ROLES_WITHIN_ARTICLE, 0.03)
            + render_paragraph(line, default_template, container)
            for line in lines
        )
        body = (
            _wrap_in_tag(rng.choice(["h1", "h1", "h2", "p"]), escape(headline)) + body
        )
        article = _wrap_in_tag(
            container, body + render_boilerplate(ROLES_AT_ARTICLE_END, 0.2)
        )
        main_section = _wrap_in_tag(
            rng.choice(WRAPPERS), article + render_boilerplate(ROLES_AFTER_ARTICLE, 0.6)
        )
        page = (
            render_boilerplate(ROLES_BEFORE_ARTICLE, 0.6)
            + main_section
            + render_boilerplate(["footer"], 0.7)
        )
        yield f"<html><body>{page}</body></html>", "\n".join([headline, *lines])


def _wrap_in_tag(tag: str, content: str) -> str:
    return f"<{tag}>{content}</{tag.split()[0]}>"
