"""Which licence covers each file: its own notice, or that of a directory above."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.frames import kept
from eddy.session import ship_package

GNU = {
    "GPL-1.0": ("GNU General Public License", "1"), "GPL-2.0": ("GNU General Public License", "2"), "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.0": ("GNU Library General Public License", "2"), "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"), "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
GNU_GRANT = "This program is free software; you can redistribute it and/or modify it under the terms of "
GNU_REST = (" This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of"
            " MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {0} for more details. You should have received a copy of the {0}"
            " along with this program; if not, ")
GNU_ENDS = ("see https://www.gnu.org/licenses/", "write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA")


def gnu_notices(name: str, version: str) -> list[str]:
    """The notices of a GNU licence. All versions have the same ones, so that
    only the name and version tell them apart."""
    grants = [GNU_GRANT + terms for terms in (
        f"the {name} as published by the Free Software Foundation; either version {version} of the License, or (at your option) any later version.",
        f"the {name} version {version} as published by the Free Software Foundation.",
        f"the {name} as published by the Free Software Foundation; version {version} of the License.")]
    return [f"This work is licensed under the {name}, version {version}", *grants,
            *(grant + GNU_REST.format(name) + end for grant in grants for end in GNU_ENDS)]


#: Notices by which texts commonly state their licence.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0",
                   "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License",
                   "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."
                   " You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in"
                   " writing, software distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either"
                   " express or implied. See the License for the specific language governing permissions and limitations under the License."],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License"],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License"],
    **{licence: gnu_notices(*of) for licence, of in GNU.items()},
    "MPL-1.1": ["The contents of this file are subject to the Mozilla Public License Version 1.1 (the License); you may not use this file except in"
                " compliance with the License."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this"
                " file, You can obtain one at https://mozilla.org/MPL/2.0/."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
}
TEXTS = os.path.join(os.path.dirname(os.path.abspath(__file__)), "licence_texts")
#: Licences whose text is that of another but for some wording.
REWORDED = {
    "AGPL-3.0": ("GPL-3.0", [
        (r"GNU (Affero )?General Public License", "GNU Affero General Public License"),
        (r"13\. Use with the .*?(?=\s14\. )", "13. Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any other provision of"
         " this License, if you modify the Program, your modified version must prominently offer all users interacting with it remotely through a computer"
         " network an opportunity to receive the Corresponding Source of your version.")]),
    "CC-BY-4.0": ("CC-BY-SA-4.0", [(r"Attribution-ShareAlike", "Attribution"), (r"\n[^\n]*(ShareAlike|BY-SA)[^\n]*", "")]),
    "CC-BY-NC-4.0": ("CC-BY-SA-4.0", [
        (r"Attribution-ShareAlike", "Attribution-NonCommercial"), (r"\n[^\n]*(ShareAlike|BY-SA)[^\n]*", ""),
        (r"reproduce and Share the Licensed Material, in whole or in part", r"\g<0>, for NonCommercial purposes only"),
        (r"produce, reproduce, and Share Adapted Material", r"\g<0> for NonCommercial purposes only")]),
}
NOTICE = re.compile(r"(?:licen[cs]e|permission is hereby|redistribut|public licen)", re.IGNORECASE)
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)([.-][^/]*)?$"
WORDS = re.compile(r"[A-Za-z0-9]+(?:[.-][A-Za-z0-9]+)*")
PARAGRAPH = r"\n[^\w\n]*\n"
#: Where pieces of a text end: sentences on one line, sentences over several lines, paragraphs.
BREAKS = [re.compile(p, re.IGNORECASE) for p in (r"\n|(?<!\bv)[.:;] ", PARAGRAPH + r"|(?<!\bv)[.!?][\"')]*\s", PARAGRAPH)]


def templates_of_all() -> dict[str, list[str]]:
    """The notices and the full text of every licence."""
    def full(licence: str) -> str:
        base, changes = REWORDED.get(licence, (licence, []))
        with open(os.path.join(TEXTS, f"{base}.txt"), encoding="utf-8") as f:
            text = f.read()
        for old, new in changes:
            text = re.sub(old, new, text, flags=re.DOTALL | re.IGNORECASE)
        return text

    return {licence: [*notices, full(licence)] for licence, notices in NOTICES.items()}


def pairs(words: list[str]) -> list[str]:
    return [f"{a} {b}" for a, b in zip(words, words[1:])]


class Templates:
    """TF-IDF vectors of licence notices and texts, over words and pairs of
    neighbouring words, compared with passages by their cosine."""

    def __init__(self, templates: dict[str, list[str]]):
        split = sorted((name, WORDS.findall(t.lower())) for name, variants in templates.items() for t in variants)
        self.names, self.lengths = [name for name, _ in split], [len(words) for _, words in split]
        found_in = Counter(term for _, term in {(name, term) for name, words in split for term in words + pairs(words)})
        self.ids = {term: i for i, term in enumerate(sorted(found_in))}
        self.unknown = 1 + np.log(len(templates))
        self.idf = self.unknown - np.log([found_in[term] for term in self.ids])
        # Each occurrence of a term adds its column to the products with the templates; the last one is for unknown terms.
        self.gain = np.zeros((len(split), len(self.ids) + 1))
        for row, (_, words) in zip(self.gain, split):
            np.add.at(row, [self.ids[term] for term in words + pairs(words)], 1)
            row[:-1] *= self.idf
            row[:-1] *= self.idf / np.linalg.norm(row)

    def nearest(self, text: str, least: float = 0.0) -> tuple[float, str | None]:
        """The highest cosine, if over ``least``, between a passage with a
        notice and a template, and the template's name.

        Passages are the sentences and paragraphs around the words that notices
        have, the whole text, and from each of their starts as many words as a
        template has. Lines may be wrapped anywhere.
        """
        notices = [m.start() for m in NOTICE.finditer(text)]
        found = [(m.start(), m[0].lower()) for m in WORDS.finditer(text)] if notices else []
        if not found:
            return 0.0, None
        places, words = np.array([at for at, _ in found]), [word for _, word in found]
        n, own = len(words), {}
        ids = np.array([self.ids[t] if t in self.ids else len(self.ids) + own.setdefault(t, len(own)) for t in words + pairs(words)])
        idf = np.append(self.idf, np.full(len(own), self.unknown))
        known = np.minimum(ids, len(self.ids))

        def sums(values: np.ndarray):
            """Of the terms from one word up to another."""
            total = np.concatenate([[0.0], np.cumsum(values)])
            return lambda start, end: total[end] - total[start] + total[n + end - 1] - total[n + start]

        at = np.unique(np.maximum(np.searchsorted(places, notices, "right") - 1, 0))
        pieces = [[[0, n]]]
        for breaks in BREAKS:
            edges = np.unique([0, *np.searchsorted(places, [m.end() for m in breaks.finditer(text)]), n])
            piece = np.searchsorted(edges, at, "right")
            pieces.append(np.stack([edges[piece - 1], edges[piece]], axis=1))
        pieces = np.unique(np.concatenate(pieces), axis=0)
        starts = np.unique(pieces[:, 0])

        # A passage's norm is at least the root of its summed squares and, since few terms must then recur often, at least that
        # sum by the norm of all terms of the text taken once. This bounds the cosine from above.
        squares, once, options = sums(idf[ids] ** 2), np.linalg.norm(idf[np.unique(ids)]), []
        for i, (gain, length) in enumerate(zip(self.gain, self.lengths)):
            start, end = np.concatenate([pieces, np.stack([starts, np.minimum(starts + length, n)], axis=1)]).T
            product = sums(gain[known])(start, end)
            summed = squares(start, end)
            bound = product / np.maximum(np.sqrt(summed), summed / once)
            hopeful = bound > least
            options.append(np.stack([bound, np.full(len(start), i), start, end, product])[:, hopeful])
        options = np.concatenate(options, axis=1)
        best, name, norms = least, None, {}
        for bound, i, start, end, product in options[:, np.lexsort((options[1], -options[0].round(9)))].T:
            if bound <= best + 1e-9:
                break
            start, end = int(start), int(end)
            if (start, end) not in norms:
                held, counts = np.unique(np.concatenate([ids[start:end], ids[n + start:n + end - 1]]), return_counts=True)
                norms[start, end] = np.linalg.norm(counts * idf[held])
            if product / norms[start, end] > best + 1e-9:
                best, name = product / norms[start, end], self.names[int(i)]
        return (float(best), name) if name else (0.0, None)


def licence_scan(files: DataFrame, threshold: float = 0.6, templates: dict[str, list[str]] | None = None) -> DataFrame:
    """The licence of each file (``path``, ``text``).

    Returns every row's ``path``; ``own_licence`` and ``similarity``, the
    template nearest to a notice in the whole text if their cosine is at least
    ``threshold``; ``licence``, its own or else that of the nearest directory
    above it with a licence file; and ``inherited_from``, that directory
    (``''`` is the root). Other columns are passed on, those with the names of
    results replaced. Null texts have no notice, null paths no directory. If a
    directory has several licence files, the most similar one counts, then the
    first by name.

    Texts are read once and never shuffled. Inheritance is worked out for each
    distinct directory by joining its ancestors with the licensed directories.
    """
    spark = files.sparkSession
    ship_package(spark)
    known = spark.sparkContext.broadcast(Templates(templates or templates_of_all()))

    @F.pandas_udf("similarity double, name string")
    def match(texts: pd.Series) -> pd.DataFrame:
        best = [known.value.nearest(t or "", threshold - 1e-6) for t in texts]
        return pd.DataFrame([b if b[1] and b[0] >= threshold else (None, None) for b in best], columns=["similarity", "name"])

    results = ("own_licence", "similarity", "licence", "inherited_from")
    others = [c for c in files.columns if c.lower() not in (*results, "text", "path")]
    held = kept(files.select("path", F.struct(*others).alias("others") if others else F.lit(None).cast("int").alias("others"), match("text").alias("m")))
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    held = held.withColumn("folder", folder)
    licensed = (held.where(F.col("m.name").isNotNull() & F.element_at(F.split("path", "/"), -1).rlike(LICENCE_FILE))
                .groupBy(F.col("folder").alias("above"))
                .agg(F.min_by("m.name", F.struct(-F.col("m.similarity"), "path")).alias("given")))
    parts = F.filter(F.split("folder", "/"), lambda p: p != "")
    lead = F.when(F.startswith("folder", F.lit("/")), F.lit("/")).otherwise(F.lit(""))
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(
        n.alias("depth"), F.when(n == 0, F.lit("")).otherwise(F.concat(lead, F.array_join(F.slice(parts, F.lit(1), n), "/"))).alias("above")))
    inherited = (held.where("folder IS NOT NULL").select("folder").distinct().select("folder", F.inline(above))
                 .join(licensed, "above").groupBy("folder").agg(F.max_by(F.struct("given", "above"), "depth").alias("from_above")))
    both = held.join(inherited, "folder", "left")
    own = F.col("m.name")
    return both.select("path", *([F.col("others")[c].alias(c) for c in others]), own.alias("own_licence"), F.col("m.similarity").alias("similarity"),
                       F.coalesce(own, F.col("from_above.given")).alias("licence"),
                       F.when(own.isNull(), F.col("from_above.above")).alias("inherited_from"))
