"""License notice texts used to train the license classifier and validate its predictions."""

UNKNOWN = "unknown"

# License names as they appear in notices, by family.
LICENSE_NAMES = {
    "MIT": ("the MIT License", "the Expat License", "an MIT-style license"),
    "Apache": (
        "the Apache License, Version 2.0",
        "the Apache 2.0 license",
        "the Apache Software License",
    ),
    "BSD": (
        "the BSD 3-Clause License",
        "the 2-clause BSD license",
        "a BSD-style license",
    ),
    "ISC": ("the ISC License",),
    "MPL": ("the Mozilla Public License, v. 2.0", "MPL 2.0"),
    "GPL": (
        "the GNU General Public License, version 3",
        "the GNU GPL version 2",
        "the GPL",
        "GPLv2",
        "GPLv3",
    ),
    "LGPL": (
        "the GNU Lesser General Public License, version 3",
        "the GNU Library General Public License, version 2",
        "the GNU LGPL version 2.1",
        "the LGPL",
    ),
    "AGPL": (
        "the GNU Affero General Public License, version 3",
        "the GNU AGPL",
        "AGPLv3",
    ),
    "GFDL": ("the GNU Free Documentation License", "the GFDL"),
    "CC-BY": (
        "CC BY 4.0",
        "a Creative Commons Attribution License",
        "Attribution 4.0 International",
    ),
    "CC-BY-SA": ("CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike License"),
    "CC-BY-ND": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives License",
    ),
    "CC-BY-NC": (
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial License",
        "a Creative Commons Attribution-NonCommercial-ShareAlike License",
        "a Creative Commons Attribution-NonCommercial-NoDerivatives License",
    ),
    "public-domain": (
        "CC0 1.0 Universal",
        "the Creative Commons Zero waiver",
        "the Unlicense",
    ),
    "Artistic": ("the Artistic License 2.0", "the Perl Artistic License"),
    "Boost": ("the Boost Software License, Version 1.0",),
    "CDDL": ("the Common Development and Distribution License", "the CDDL"),
    "EPL": ("the Eclipse Public License, version 2.0", "EPL 2.0"),
    "EUPL": ("the European Union Public Licence", "the EUPL"),
    "Zlib": ("the zlib License", "the zlib/libpng license"),
    # Licenses outside the families above, so that such notices aren't misclassified as the nearest family.
    UNKNOWN: (
        "the Academic Free License 3.0",
        "the Open Software License, Version 3.0",
        "the Microsoft Public License, version 1.0",
        "the Open Government Licence",
        "a commercial license",
    ),
}

# Common notice sentences, with a placeholder for the license name.
NOTICE_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "Available under {}.",
    "This work is licensed under {}.",
    "Distributed under the terms of {}.",
    "Use of this source code is governed by {}.",
    "License: {}",
)

# Machine-readable SPDX identifiers and their tag formats.
TAG_TEMPLATES = ("SPDX-License-Identifier: {}", "License: {}")
SPDX_IDS = {
    "MIT": "MIT",
    "Apache": "Apache-2.0",
    "BSD": "BSD-3-Clause",
    "ISC": "ISC",
    "MPL": "MPL-2.0",
    "GPL": "GPL-3.0",
    "LGPL": "LGPL-3.0",
    "AGPL": "AGPL-3.0",
    "GFDL": "GFDL-1.3",
    "CC-BY": "CC-BY-4.0",
    "CC-BY-SA": "CC-BY-SA-4.0",
    "CC-BY-ND": "CC-BY-ND-4.0",
    "CC-BY-NC": "CC-BY-NC-4.0",
    "public-domain": "CC0-1.0",
    "Artistic": "Artistic-2.0",
    "Boost": "BSL-1.0",
    "CDDL": "CDDL-1.0",
    "EPL": "EPL-2.0",
    "EUPL": "EUPL-1.2",
    "Zlib": "Zlib",
    UNKNOWN: "NCSA",
}

# License URLs, which are often the only license information on a web page.
LICENSE_URLS = {
    "MIT": "opensource.org/licenses/MIT",
    "Apache": "apache.org/licenses/LICENSE-2.0",
    "BSD": "opensource.org/licenses/BSD-3-Clause",
    "MPL": "mozilla.org/MPL/2.0",
    "GPL": "gnu.org/licenses/gpl-3.0",
    "LGPL": "gnu.org/licenses/lgpl-3.0",
    "AGPL": "gnu.org/licenses/agpl-3.0",
    "CC-BY": "creativecommons.org/licenses/by/4.0",
    "CC-BY-SA": "creativecommons.org/licenses/by-sa/4.0",
    "CC-BY-ND": "creativecommons.org/licenses/by-nd/4.0",
    "CC-BY-NC": "creativecommons.org/licenses/by-nc/4.0",
    "public-domain": "creativecommons.org/publicdomain/zero/1.0",
}

# Distinctive clauses from the license texts.
CLAUSES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction",
    ),
    "Apache": (
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    "GPL": (
        "you can redistribute it and/or modify it under the terms of the GNU General Public License",
    ),
    "LGPL": (
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
    ),
    "AGPL": (
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
    ),
    "Artistic": (
        "you can redistribute it and/or modify it under the same terms as Perl itself",
    ),
    "Zlib": ("The origin of this software must not be misrepresented",),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
        "This work is in the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Proprietary and confidential.",
        "Unauthorized copying of this file is strictly prohibited.",
        "No part of this publication may be reproduced without prior written permission.",
    ),
}

# Sentences that share vocabulary with notices but grant no license.
HARD_NEGATIVES = (
    "She studied physics at MIT and works there now.",
    "Er kam mit dem Zug und blieb mit uns.",
    "The Apache helicopter was released from service.",
    "Apache is a web server, and version 2.0 of the software is available.",
    "A gnu is a large antelope.",
    "The general public has the right to use the commons.",
    "You need a license to drive, and the license is available for a fee.",
    "The bar is licensed to sell wine under the following conditions.",
    "The prisoner was released under the terms of the treaty.",
    "All seats are reserved, and human rights are for all.",
    "The domain of this function is the set of all positive numbers.",
    "Please cc me by Monday.",
    "This work is creative, and the source of this code is confidential.",
    "BSD and GNU are operating systems.",
    "We compared the GPL with other licenses.",
    "Permission is granted to any person who asks.",
)


def build_notices() -> list[tuple[str, str]]:
    """Return all notices as (family, text) pairs."""
    notices = [
        (family, template.format(name))
        for family, names in LICENSE_NAMES.items()
        for name in names
        for template in NOTICE_TEMPLATES
    ]
    spdx_tags = [
        (family, tag.format(spdx_id))
        for family, spdx_id in SPDX_IDS.items()
        for tag in TAG_TEMPLATES
    ]
    excerpts = [
        (family, clause) for family, clauses in CLAUSES.items() for clause in clauses
    ]
    return notices + spdx_tags + excerpts + list(LICENSE_URLS.items()) + _build_titles()


def _build_titles() -> list[tuple[str, str]]:
    """Return (family, title) pairs built from full license names. Bare abbreviations are excluded."""
    full_names = [
        (family, name)
        for family, names in LICENSE_NAMES.items()
        for name in names
        if " Licen" in name
    ]
    return [(family, name.split(maxsplit=1)[1]) for family, name in full_names]
