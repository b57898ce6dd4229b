"""Hand-written synthetic page templates for the tests, held out from the labeller's training data.

`{headline}` and `{body}` are the main text. `{prose}` and `{word}` are filler, sampled
independently for each occurrence.
"""

import re
from html import escape
from random import Random

LINKS = "".join(f'<li><a href="/{i}">{{word}}</a></li>' for i in range(5))
HEAD = """<!DOCTYPE html><html><head><title>{headline}</title><style>p > a { color: red }</style>
<script>if (a < b) document.write("<p>script</p>")</script></head>"""

SITES = {
    "semantic": f"""<body><div id="cookie-banner"><p>{{prose}}</p><button>OK</button></div>
        <header><h1><a href="/">{{word}}</a></h1><nav><ul>{LINKS}</ul></nav></header>
        <main><article><header><h1>{{headline}}</h1></header>{{body}}
        <div class="share"><a href="#">{{word}}</a> <a href="#">{{word}}</a></div></article>
        <section id="comments"><h2>{{word}}</h2><div class="comment"><b>{{word}}</b><p>{{prose}}</p>
        </div><div class="comment"><b>{{word}}</b><p>{{prose}}</p></div></section></main>
        <aside><h3>{{word}}</h3><p>{{prose}}</p><ul>{LINKS}</ul></aside>
        <form><label>{{word}}</label><input name="q"></form><footer><p>{{prose}}</p></footer>""",
    "named boxes": f"""<body class="single with-sidebar"><div id="top"><div class="logo">{{word}}
        </div><ul class="mainMenu">{LINKS}</ul></div><div id="outer"><div class="left sidebar">
        <p>{{prose}}</p><p>{{prose}}</p></div><div class="post-content"><h1>{{headline}}</h1>
        <div class="ad-slot">{{prose}}</div>{{body}}<div class="newsletter"><p>{{prose}}</p></div>
        </div><div class="comment-list"><p>{{prose}}</p><p>{{prose}}</p><p>{{prose}}</p></div></div>
        <div class="site-footer">&copy; {{prose}}</div>""",
    "table": f"""<body><table width="100%"><tr><td colspan="3"><a href="/">{{word}}</a> |
        <a href="/">{{word}}</a><tr><td><ul>{LINKS}</ul><td><h2>{{headline}}</h2>{{body}}
        <td><a href="/x">{{prose}}</a><tr><td colspan="3"><small>&copy; {{word}} {{word}}</small>
        </table>""",
    "nameless boxes": f"""<body><div class="x1"><div class="q7"><ul>{LINKS}</ul></div>
        <div class="k2"><div class="z9"><h1>{{headline}}</h1>{{body}}</div><div class="v4">
        <h4>{{word}}</h4><ul>{LINKS}</ul></div></div><div class="j3"><h3>{{word}}</h3>
        <div class="u8"><div>{{word}}</div><p>{{prose}}</p></div>
        <div class="u8"><div>{{word}}</div><p>{{prose}}</p></div></div>
        <div class="w5">&copy; {{word}} <a href="/">{{word}}</a></div></div>""",
    "comments within": f"""<body><nav>{LINKS}</nav><article><h1>{{headline}}</h1>{{body}}
        <aside>{{prose}}</aside><footer>{{word}} {{word}}</footer><section class="comments">
        <article><p>{{prose}}</p></article><article><p>{{prose}}</p></article></section></article>
        <div role="contentinfo">{{prose}}</div>""",
    "lively discussion": f"""<body><header>{{word}}</header><main><article><h1>{{headline}}</h1>
        {{body}}</article><section class="comments">{"<p>{prose} {prose} {prose}</p>" * 12}
        </section></main><footer>{{prose}}</footer>""",
    "misleading article": f"""<body><nav><ul>{LINKS}</ul></nav><div class="ad">{{prose}}</div>
        <article class="post ad-free has-comments"><h1>{{headline}}</h1>{{body}}</article>
        <footer>{{prose}}</footer>""",
    "misleading body": f"""<body><header><ul>{LINKS}</ul></header><main><h1>{{headline}}</h1>
        <div class="entry-content no-sidebar share-enabled">{{body}}</div></main>
        <aside><p>{{prose}}</p></aside><footer>{{prose}}</footer>""",
    "roles": f"""<body><div role="banner">{{word}}</div><div role="navigation"><ul>{LINKS}</ul>
        </div><div role="main"><h1>{{headline}}</h1>{{body}}</div><div role="complementary">
        <p>{{prose}}</p></div><div role="alertdialog"><p>{{prose}}</p></div>
        <div role="contentinfo"><p>{{prose}}</p></div>""",
    "utility classes": f"""<body class="bg-white"><div class="flex min-h-screen"><nav class="w-64">
        <ul>{LINKS}</ul></nav><main class="mx-auto top-0"><h1 class="text-3xl">{{headline}}</h1>
        <div class="prose text-gray">{{body}}</div></main><aside class="text-sm"><p>{{prose}}</p>
        </aside></div><footer class="text-xs"><p>{{prose}}</p></footer>""",
    "manual": f"""<body><div class="document"><div class="wrapper"><div class="body"><section>
        <h1>{{headline}}</h1><section>{{body}}</section></section></div></div>
        <div class="docsidebar" role="navigation"><h3>{{word}}</h3><ul>{LINKS}</ul></div></div>
        <div class="footer">&copy; {{prose}}</div>""",
    "teasers first": f"""<body><header><nav>{LINKS}</nav></header><section class="trending">
        <article><h2><a href="/1">{{word}} {{word}}</a></h2><p>{{prose}}</p></article>
        <article><h2><a href="/2">{{word}} {{word}}</a></h2><p>{{prose}}</p></article></section>
        <article><h1>{{headline}}</h1>{{body}}</article><footer>{{prose}}</footer>""",
    "notice within": f"""<body><nav>{LINKS}</nav><article><h1>{{headline}}</h1>
        <div class="notice">{{prose}}</div>{{body}}<div class="ad">{{prose}}</div>
        <form><p>{{prose}}</p><input></form></article><div id="comments"><p>{{prose}}</p></div>""",
    "bare": "<body><h1>{headline}</h1>{body}",
}


def generate_page(site: str, words: list[str], rng: Random) -> tuple[str, str]:
    """Generate a page from the site's template and return its HTML and main text."""

    def sample_span(min_words: int, max_words: int) -> str:
        start = rng.randrange(len(words) - max_words)
        return " ".join(words[start : start + rng.randint(min_words, max_words)])

    headline = sample_span(4, 9)
    parts = [("<p>{}</p>", sample_span(10, 120)) for _ in range(rng.randint(2, 12))]
    parts.insert(1, ("<h2>{}</h2>", sample_span(2, 6)))
    parts.insert(-1, ("<ul><li>{}</li></ul>", sample_span(3, 20)))
    parts.append(('<p>{} <a href="/more"></a></p>', sample_span(1, 40)))
    renderers = {
        "headline": lambda: escape(headline),
        "body": lambda: "\n".join(
            template.format(escape(text)) for template, text in parts
        ),
        "prose": lambda: escape(sample_span(10, 50)),
        "word": lambda: escape(sample_span(1, 2)),
    }
    html = re.sub(r"\{(\w+)\}", lambda match: renderers[match[1]](), HEAD + SITES[site])
    return html, " ".join([headline, *(text for _, text in parts)])
