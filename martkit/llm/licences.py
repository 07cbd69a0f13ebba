"""Licence statements in documents: a trained paragraph classifier, confirmed by templates.

The words and word pairs of licence notices that a paragraph holds go through a logistic regression
over licence families and an "other" class. It learns from all ordinary paragraphs: those that hold
the same terms are one training row, weighted by their number. A family counts only above a threshold
that is set on ordinary paragraphs kept from training; a prediction whose paragraph holds too little of
any of the family's templates is reported as unknown.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.session import checkpoint_dir, join_path, new_run_dir

# Common forms of licence notices, by SPDX identifier or family.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Distributed under the Apache License 2.0."),
    ("GPL", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL", "This program is free software: you can redistribute it under the terms of the GNU General Public License"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD", "Released under the BSD 3-Clause License."),
    ("MPL-2.0", "This file is subject to the terms of the Mozilla Public License, version 2.0."),
    ("CC-BY-NC", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY", "Licensed under CC BY 4.0."),
    ("CC-BY", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("proprietary", "All rights reserved."),
    ("LGPL", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL", "This library is free software; you can redistribute it under the terms of the GNU Lesser General Public License"),
    ("LGPL", "Released under the LGPL."),
    ("AGPL", "This program is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL", "This program is free software: you can redistribute it under the terms of the GNU Affero General Public License"),
    ("AGPL", "Released under the AGPL."),
    ("CC-BY-SA", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-ND", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-ND", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    ("ISC", "Released under the ISC License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
]
# The standard notices in full, as they stand in one paragraph.
NOTICES = [
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
            "permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright "
            "notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
                   "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
                   "required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
                   "\"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the "
                   "specific language governing permissions and limitations under the License."),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
            "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version. "
            "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
            "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
            "conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and "
            "the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of "
            "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("CC-BY-NC", "This work is licensed under the Creative Commons Attribution-NonCommercial 4.0 International License. To view a copy of "
                 "this license, visit http://creativecommons.org/licenses/by-nc/4.0/ or send a letter to Creative Commons, PO Box 1866, "
                 "Mountain View, CA 94042, USA."),
    ("CC-BY", "This work is licensed under the Creative Commons Attribution 4.0 International License. To view a copy of this license, "
              "visit http://creativecommons.org/licenses/by/4.0/ or send a letter to Creative Commons, PO Box 1866, Mountain View, CA "
              "94042, USA."),
]
OTHER, UNKNOWN = "other", "unknown"


def terms(text: str | Column) -> Column:
    """Words and word pairs of a text; dots count within words, as in version numbers."""
    text = F.col(text) if isinstance(text, str) else text
    spaced = F.regexp_replace(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}. ]+", " "), r"(?<!\.)\.++(?= |$)", "")
    words = F.array_remove(F.split(spaced, " "), "")
    last = lambda w: F.greatest(F.size(w) - 1, F.lit(0))
    pairs = lambda w: F.zip_with(F.slice(w, 1, last(w)), F.slice(w, 2, last(w)), lambda a, b: F.concat(a, F.lit(" "), b))
    # As an element of an array, the words are split once and not for each use.
    return F.transform(F.array(words), lambda w: F.concat(w, pairs(w)))[0]


def paragraphs(docs: DataFrame) -> DataFrame:
    """(doc_id, line, paragraph) for each line of text with a letter in it."""
    return (docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "paragraph"))
            .where(F.col("paragraph").rlike(r"\p{L}")))


def with_terms(rows: DataFrame, listed: list[str]) -> DataFrame:
    """Paragraphs with those of the ``listed`` terms that they hold, and whether half of their words are those of templates."""
    words = F.lit(sorted({w for _, t in TEMPLATES for w in t.lower().rstrip(".").split()}))
    held = F.array_sort(F.array_distinct(F.filter(terms("paragraph"), lambda t: t.isin(listed))))
    telling = F.size(F.array_intersect("held", words)) >= 0.5 * F.size(F.split("paragraph", " "))
    return rows.withColumn("held", held).withColumn("telling", telling)


def ordinary_paragraphs(rows: DataFrame, notices: list[list[str]], similarity: float = 0.5) -> DataFrame:
    """(held, count): which terms of ``notices`` ordinary paragraphs hold, and how many paragraphs hold just these.

    ``rows`` comes from ``with_terms``. All count but those made up mostly of words from templates and
    those that hold a notice."""
    # Most hold too few terms for any but the shortest notices, which their number tells at once.
    holds = lambda t: (F.size("held") >= similarity * F.size(t)) & (F.size(F.array_intersect(t, "held")) >= similarity * F.size(t))
    return rows.where("not telling").groupBy("held").count().where(~F.exists(F.lit(notices), holds))


def licence_scan(docs: DataFrame, similarity: float = 0.5) -> DataFrame:
    """(doc_id, line, family, probability, template_similarity, paragraph) for each licence statement.

    Null and empty texts have no paragraphs; repeated rows give repeated results.
    ``template_similarity`` is the largest share of a template's terms that the paragraph holds, so text
    around a notice does not count against it.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    known = spark.createDataFrame(TEMPLATES + NOTICES, "family string, text string").withColumn("terms", F.array_distinct(terms("text")))
    names = [OTHER, *dict.fromkeys(f for f, _ in TEMPLATES)]
    notices = [r.terms for r in known.select("terms").collect()]
    listed = sorted(set().union(*notices))
    # Stored, the terms are found once, for learning and for the search.
    found, store = with_terms(paragraphs(docs), listed), new_run_dir(spark, "licence_scan")
    found.write.option("compression", "zstd").parquet(store)
    rows = spark.read.schema(found.schema).parquet(store)
    plain = ordinary_paragraphs(rows, notices, similarity).checkpoint()
    fold = F.pmod(F.xxhash64("held", F.lit(3)), F.lit(4))
    total = plain.agg(F.sum("count")).first()[0] or 1
    label = F.array_position(F.lit(names), F.col("family")) - 1
    examples = known.select(label.cast("double").alias("label"), F.lit(total / (4.0 * len(notices))).alias("weight"), F.col("terms").alias("held"))
    training = plain.where(fold > 0).select(F.lit(0.0).alias("label"), F.col("count").cast("double").alias("weight"), "held").union(examples)
    vectors = CountVectorizerModel.from_vocabulary(listed, "held", "features").setBinary(True)
    model = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=40, family="multinomial").fit(vectors.transform(training))

    def classified(frame: DataFrame) -> DataFrame:
        return (model.transform(vectors.transform(frame)).withColumn("chances", F.slice(vector_to_array("probability"), 2, len(names) - 1))
                .withColumn("best", F.array_max("chances")).drop("features", "rawPrediction", "probability", "prediction"))

    # Rounded down, the chances are few, however many paragraphs there are.
    chances = classified(plain.where(fold == 0)).groupBy((F.floor(10000 * F.col("best")) / 10000).alias("best")).agg(F.sum("count").alias("n"))
    cut = max(0.5, chances.agg(F.percentile("best", 0.999, F.col("n"))).first()[0] or 0.0)
    hits = classified(rows).where(F.col("best") >= cut)
    family = F.element_at(F.lit(names[1:]), F.array_position("chances", F.col("best")).cast("int"))
    templates = known.groupBy("family").agg(F.collect_list("terms").alias("templates"))
    near = F.array_max(F.transform("templates", lambda t: F.size(F.array_intersect(t, "held")) / F.size(t)))
    return (hits.withColumn("family", family).join(F.broadcast(templates), "family").withColumn("template_similarity", near)
            .select("doc_id", "line", F.when(F.col("template_similarity") >= similarity, F.col("family")).otherwise(UNKNOWN).alias("family"),
                    F.col("best").alias("probability"), "template_similarity", "paragraph"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence statements in all documents."""
    return licence_scan(spark.read.parquet(join_path(data_dir, "documents.parquet")))
