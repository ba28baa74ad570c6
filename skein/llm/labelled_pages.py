"""Made-up web pages whose main text is marked, to learn page structure from.

Each page sets one of several usual article layouts between menus, notices, adverts,
forms, comments and footers of usual kinds.  Its words mean nothing.  ``data-main`` says
whether an element and what is in it belong to the main text.
"""

from __future__ import annotations

import random

BEFORE = """
<nav><ul>{links}</ul></nav>
<header><a href="/">{name}</a><p>{line}</p></header>
<header class="site-header"><div class="logo">{name}</div><nav>{links}</nav></header>
<div class="menu"><ul>{links}</ul></div>
<div id="navigation" role="navigation"><ul class="nav">{links}</ul></div>
<div id="header"><h2>{name}</h2><p>{line}</p></div>
<div class="cookie-notice"><p>{paragraph}</p><a href="/p">{name}</a></div>
<div id="consent" role="dialog"><p>{paragraph}</p></div>
<div class="notice alert">{line}</div>
<div class="ad">{line}</div>
<div class="advert banner"><p>{line}</p></div>
<div class="ads sponsored"><a href="/x">{line}</a></div>
<div class="breadcrumbs"><a href="/a">{name}</a> <a href="/b">{name}</a></div>
<form class="search" role="search"><label>{name}</label><input></form>
""".strip().splitlines()

AFTER = """
<footer>{line}</footer>
<footer><p>{paragraph}</p><ul>{links}</ul></footer>
<div id="footer" class="copyright"><p>{line}</p></div>
<aside><h3>{name}</h3><p>{paragraph}</p></aside>
<aside class="sidebar"><ul>{links}</ul></aside>
<div class="sidebar widget"><h4>{name}</h4><ul>{links}</ul></div>
<div class="related"><h3>{name}</h3><ul>{links}</ul></div>
<section class="comments" id="comments"><h3>{name}</h3><div class="comment"><p>{paragraph}</p></div></section>
<div class="comments"><ol class="comment-list"><li class="comment"><p>{paragraph}</p><p>{paragraph}</p></li></ol></div>
<div class="replies"><div class="reply"><p>{paragraph}</p></div></div>
<form class="newsletter"><p>{paragraph}</p><input></form>
<form action="/c"><fieldset><legend>{name}</legend><label>{line}</label></fieldset></form>
<div class="share social"><a href="/s">{name}</a><a href="/t">{name}</a></div>
""".strip().splitlines()

ARTICLES = """
<article data-main="1"><h1>{line}</h1>{body}</article>
<article data-main="1">{body}</article>
<main><article data-main="1"><h1>{line}</h1>{body}</article></main>
<main data-main="1"><h1>{line}</h1>{body}</main>
<main role="main"><section data-main="1"><h2>{line}</h2>{body}</section></main>
<div class="content" data-main="1"><h1>{line}</h1>{body}</div>
<div id="content"><div class="post entry" data-main="1"><h2>{line}</h2>{body}</div></div>
<div class="article-body" data-main="1"><h1>{line}</h1>{body}</div>
<div class="container"><div class="story text" data-main="1">{body}</div></div>
<div data-main="1"><h1>{line}</h1>{body}</div>
""".strip().splitlines()

BODY = """
<p>{paragraph}</p>
<p>{paragraph}</p>
<p>{paragraph}</p>
<p>{line}</p>
<p>{short}</p>
<p>{paragraph} <a href="/r">{name}</a> {line}</p>
<h2>{line}</h2>
<ul><li>{line}</li><li>{paragraph}</li></ul>
<blockquote><p>{paragraph}</p></blockquote>
<pre>{line}</pre>
<table><tr><td>{name}</td><td>{line}</td></tr></table>
<figure><figcaption>{line}</figcaption></figure>
<section><h3>{line}</h3><p>{paragraph}</p></section>
<div><p>{paragraph}</p></div>
""".strip().splitlines()

_SYLLABLES = "ta ri mo ne lu sa ke vo di pa".split()


def labelled_pages(count: int = 600, seed: int = 5) -> list[str]:
    """``count`` pages, the same ones for the same ``seed``."""
    draw = random.Random(seed)

    def words(least: int, most: int, end: str) -> str:
        return " ".join("".join(draw.choices(_SYLLABLES, k=draw.randint(1, 4)))
                        for _ in range(draw.randint(least, most))).capitalize() + end

    def filled(form: str) -> str:
        while "{" in form:
            before, _, rest = form.partition("{")
            kind, _, after = rest.partition("}")
            form = before + {
                "name": lambda: words(1, 2, ""), "short": lambda: words(1, 3, "."),
                "line": lambda: words(3, 12, draw.choice([".", ""])),
                "paragraph": lambda: " ".join(words(5, 20, ".") for _ in range(draw.randint(1, 8))),
                "links": lambda: "".join(f'<li><a href="/l">{words(1, 2, "")}</a></li>'
                                         for _ in range(draw.randint(3, 9))),
                "body": lambda: "".join(draw.choices(BODY, k=draw.choice([0, 1, 3, 8, 20]))) + draw.choice(inside),
            }[kind]() + after
        return form

    # Some articles hold an element that is not part of them.
    inside = [""] * 30 + [x.replace(">", ' data-main="0">', 1) for x in BEFORE + AFTER if "<header" not in x]
    return [filled("<html><body>" + "".join(draw.sample(BEFORE, draw.randint(0, 4))) + draw.choice(ARTICLES)
                   + "".join(draw.sample(AFTER, draw.randint(0, 4))) + "</body></html>") for _ in range(count)]
