"""Wordings of licences, by SPDX identifier where one exists.

An empty line parts the wordings of a licence: short notices, headers of source
files, and licence texts.  Short licences stand here in full.  Long ones are
known by their opening, which every copy of the full text begins with.
"""

_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution. """
_BSD_3 = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission. """
_BSD_END = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS
OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""


def _gnu(name: str, version: str, opening: str) -> str:
    """Notices, file header and opening of a GNU licence."""
    return f"""This work is licensed under the {name}, version {version}.

Licensed under the {name}, version {version}.

Licensed under the {name} v{version}.

This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published by
the Free Software Foundation, either version {version} of the License, or (at your option) any later version. This
program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.

{name} Version {version}, {opening} Everyone is permitted to copy and distribute verbatim copies of this license
document, but changing it is not allowed."""


def _creative_commons(short: str, name: str) -> str:
    """Notices and opening of a Creative Commons licence, version 4.0."""
    return f"""Licensed under {short} 4.0.

This work is licensed under a Creative Commons {name} 4.0 International License.

Creative Commons {name} 4.0 International Public License By exercising the Licensed Rights (defined below), You accept
and agree to be bound by the terms and conditions of this Creative Commons {name} 4.0 International Public License."""


_FSF = "Copyright (C) 2007 Free Software Foundation, Inc."

TEMPLATES = {
    "AGPL-3.0": _gnu("GNU Affero General Public License", "3", f"19 November 2007 {_FSF}"),
    "Apache-2.0": """Licensed under the Apache License, Version 2.0.

Released under the Apache License 2.0.

Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable
law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES
OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and
limitations under the License.

Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND
DISTRIBUTION 1. Definitions. "License" shall mean the terms and conditions for use, reproduction, and distribution as
defined by Sections 1 through 9 of this document.""",
    "BSD-2-Clause": f"""Released under the 2-Clause BSD License.

{_BSD_2}{_BSD_END}""",
    "BSD-3-Clause": f"""Released under the 3-Clause BSD License.

{_BSD_2}{_BSD_3}{_BSD_END}""",
    "CC-BY-4.0": _creative_commons("CC BY", "Attribution"),
    "CC-BY-NC-4.0": _creative_commons("CC BY-NC", "Attribution-NonCommercial"),
    "CC-BY-SA-4.0": _creative_commons("CC BY-SA", "Attribution-ShareAlike"),
    "CC0-1.0": """Released into the public domain under CC0 1.0.

Creative Commons Legal Code CC0 1.0 Universal""",
    "GPL-2.0": _gnu("GNU General Public License", "2", "June 1991 Copyright (C) 1989, 1991 Free Software Foundation, Inc."),
    "GPL-3.0": _gnu("GNU General Public License", "3", f"29 June 2007 {_FSF}"),
    "ISC": """Released under the ISC License.

Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS"
AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY
AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER
TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    "LGPL-3.0": _gnu("GNU Lesser General Public License", "3", f"29 June 2007 {_FSF}"),
    "MIT": """Released under the MIT License.

Licensed under the MIT License.

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy,
modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice
shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY
OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR
PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR
THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "MPL-2.0": """Licensed under the Mozilla Public License, Version 2.0.

This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.

Mozilla Public License Version 2.0 1. Definitions 1.1. "Contributor" means each individual or legal entity that creates,
contributes to the creation of, or owns Covered Software.""",
    "all-rights-reserved": "All rights reserved.",
}
