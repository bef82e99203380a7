"""Templates for common licences: the usual one-line notices and the standard header or text, keyed by licence name."""

_GPL_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} "
    "Public License as published by the Free Software Foundation, either version {version} of the License, or (at "
    "your option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT "
    "ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See "
    "the GNU {kind} Public License for more details."
)
_BSD_TEXT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
    "this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
    "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution. {third_clause}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND "
    'CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED '
    "WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."
)
_BSD_THIRD_CLAUSE = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
    "promote products derived from this software without specific prior written permission. "
)
_MIT_TEXT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without '
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
    "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
    "conditions: The above copyright notice and this permission notice shall be included in all copies or "
    'substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS '
    "OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE "
    "AND NONINFRINGEMENT."
)
_APACHE_HEADER = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
    "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
    "required by applicable law or agreed to in writing, software distributed under the License is distributed on "
    'an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for '
    "the specific language governing permissions and limitations under the License."
)
_MPL_HEADER = (
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
    "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."
)


def _gnu_templates(kind: str, version: int) -> tuple[str, ...]:
    notice = f"Licensed under the GNU {kind} Public License, version {version}."
    return notice, _GPL_HEADER.format(kind=kind, version=version)


def _creative_commons_templates(short_name: str, full_name: str) -> tuple[str, ...]:
    return (
        f"Licensed under CC {short_name} 4.0.",
        f"This work is licensed under a Creative Commons {full_name} 4.0 International License.",
    )


TEMPLATES = {
    "AGPL-3.0": _gnu_templates("Affero General", 3),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.", _APACHE_HEADER),
    "BSD-2-Clause": (
        "Licensed under the BSD 2-Clause License.",
        _BSD_TEXT.format(third_clause=""),
    ),
    "BSD-3-Clause": (
        "Licensed under the BSD 3-Clause License.",
        _BSD_TEXT.format(third_clause=_BSD_THIRD_CLAUSE),
    ),
    "CC-BY-4.0": _creative_commons_templates("BY", "Attribution"),
    "CC-BY-NC-4.0": _creative_commons_templates("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-SA-4.0": _creative_commons_templates("BY-SA", "Attribution-ShareAlike"),
    "GPL-2.0": _gnu_templates("General", 2),
    "GPL-3.0": _gnu_templates("General", 3),
    "LGPL-3.0": _gnu_templates("Lesser General", 3),
    "MIT": (
        "Licensed under the MIT License.",
        "Released under the MIT License.",
        _MIT_TEXT,
    ),
    "MPL-2.0": ("Licensed under the Mozilla Public License, version 2.0.", _MPL_HEADER),
    "Proprietary": ("All rights reserved.",),
}
