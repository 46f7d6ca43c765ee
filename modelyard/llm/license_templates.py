"""Notice templates for common licences, labelled by SPDX identifier."""

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_GNU_LICENSE_NAMES = {
    "GPL-2.0": ("GNU General Public License", "GPL", "2"),
    "GPL-3.0": ("GNU General Public License", "GPL", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "LGPL", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "LGPL", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "AGPL", "3"),
}
_CREATIVE_COMMONS_NAMES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
# Names used for each licence in one-sentence notices.
_LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "Apache-2.0": ["the Apache License, Version 2.0"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "Unlicense": ["the Unlicense"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    **{
        spdx: [f"the {name}, version {version}", f"the {acronym} v{version}"]
        for spdx, (name, acronym, version) in _GNU_LICENSE_NAMES.items()
    },
    **{
        f"CC-{code}-4.0": [
            f"CC {code} 4.0",
            f"a Creative Commons {name} 4.0 International License",
        ]
        for code, name in _CREATIVE_COMMONS_NAMES.items()
    },
}

_BSD_TEXT = """Redistribution and use in source and binary forms, with or without modification, are
    permitted provided that the following conditions are met: Redistributions of source code must
    retain the above copyright notice, this list of conditions and the following disclaimer.
    Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
# The official grant clause or standard header of each licence.
_LICENSE_TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License at""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License,
        v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at""",
    "BSD-2-Clause": _BSD_TEXT,
    "BSD-3-Clause": f"""{_BSD_TEXT} Neither the name of the copyright holder nor the names of its
        contributors may be used to endorse or promote products derived from this software without
        specific prior written permission.""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    ALL_RIGHTS_RESERVED: "All rights reserved.",
    **{
        spdx: f"""This program is free software: you can redistribute it and/or modify it under the
            terms of the {name} as published by the Free Software Foundation, either version
            {version} of the License, or (at your option) any later version."""
        for spdx, (name, _, version) in _GNU_LICENSE_NAMES.items()
    },
}

TEMPLATES = (
    *_LICENSE_TEXTS.items(),
    *((spdx, f"SPDX-License-Identifier: {spdx}") for spdx in _LICENSE_NAMES),
    *(
        (spdx, notice)
        for spdx, names in _LICENSE_NAMES.items()
        for name in names
        for notice in (
            name.removeprefix("the ").removeprefix("a "),
            f"Licensed under {name}",
            f"Released under {name}",
            f"This work is licensed under {name}",
            f"This file is distributed under the terms of {name}",
        )
    ),
)
