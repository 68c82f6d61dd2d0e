"""Wording of common licence notices, one entry per notice or paragraph, by SPDX identifier.

``TELLING`` lists phrases that tell a licence from others with nearly the same
wording: where a template holds two adjacent words of such a phrase, so must
every passage that matches it.
"""

#: Conditions that a Creative Commons licence can add to attribution, by their short form.
CC_CONDITIONS = {"NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
CC_KINDS = ((), ("NC",), ("SA",), ("ND",), ("NC", "SA"), ("NC", "ND"))

CC_TEMPLATES = tuple(
    (f"{'-'.join(('CC-BY', *kind))}-4.0", text) for kind in CC_KINDS for text in (
        f"Licensed under {'-'.join(('CC BY', *kind))} 4.0.",
        "This work is licensed under a Creative Commons "
        f"{'-'.join(('Attribution', *map(CC_CONDITIONS.get, kind)))} 4.0 International License."))

TELLING = {
    "AGPL-3.0": ("GNU Affero", "version 3"),
    "Apache-2.0": ("version 2",),
    "BSD-2-Clause": ("BSD 2 clause",),
    "BSD-3-Clause": ("BSD 3 clause",),
    "BSL-1.0": ("version 1",),
    "EPL-1.0": ("license v1",),
    "EPL-2.0": ("license 2",),
    "GPL-2.0": ("GNU General", "version 2"),
    "GPL-3.0": ("GNU General", "version 3"),
    "LGPL-2.1": ("GNU Lesser", "version 2 1"),
    "LGPL-3.0": ("GNU Lesser", "version 3"),
    "MPL-2.0": ("v 2",),
} | {
    f"{'-'.join(('CC-BY', *kind))}-4.0": (
        " ".join(("BY", *kind, "4")), " ".join(("Attribution", *map(CC_CONDITIONS.get, kind), "4")))
    for kind in CC_KINDS
}

TEMPLATES = CC_TEMPLATES + (
    ("all-rights-reserved", "All rights reserved."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
     "Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or "
     "(at your option) any later version."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
     "in compliance with the License. You may obtain a copy of the License at "
     "http://www.apache.org/licenses/LICENSE-2.0"),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License "
     "is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. "
     "See the License for the specific language governing permissions and limitations under the License."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
     "that the following conditions are met:"),
    ("BSD", "Released under the BSD License."),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
     "or promote products derived from this software without specific prior written permission."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring "
     "rights to this work."),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
     "License v1.0 which accompanies this distribution"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
     "License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
     "General Public License as published by the Free Software Foundation; either version 2 of the License, or (at "
     "your option) any later version."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
     "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
     "your option) any later version."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
     "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
     "Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or "
     "(at your option) any later version."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
     "Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or "
     "(at your option) any later version."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
     "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
     "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies "
     "of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
     "conditions:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
     "MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
)
