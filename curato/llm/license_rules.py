"""Known licence sentences and the order in which licences use them.

Sentences are written as they read once normalised: small letters, words
separated by single spaces, no punctuation.  `*` stands for up to eight words,
such as names and years.  A sentence may hold colons, semicolons and
abbreviations: it is looked up across them.
"""

#: Identifier of each sentence, and the sentence.
SENTENCES = {
    "mit-named": "* released under the mit license",
    "mit-licensed": "* licensed under the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "as-is": "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement",
    "no-liability": "in no event shall the authors or copyright holders be liable for any claim damages or other liability whether in an action of contract tort or otherwise arising from out of or in connection with the software or the use or other dealings in the software",
    "apache2-named": "* licensed under the apache license version 2 0",
    "apache2-defined": "* licensed under the apache license version 2 0 the license",
    "apache2-granted": "* licenses this file to you under the apache license version 2 0 the license",
    "apache2-no-use": "you may not use this file except in compliance with the license",
    "apache2-copy": "you may obtain a copy of the license at * www apache org licenses license 2 0",
    "apache2-as-is": "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "* redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "* redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-endorse": "* neither the name of * nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "gpl3-named": "* licensed under the gnu general public license version 3",
    "gpl2-named": "* licensed under the gnu general public license version 2",
    "gpl-grant": "* is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "gpl2-grant": "* is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version",
    "lgpl3-named": "* licensed under the gnu lesser general public license version 3",
    "lgpl3-grant": "* is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "lgpl21-named": "* licensed under the gnu lesser general public license version 2 1",
    "lgpl21-grant": "* is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 2 1 of the license or at your option any later version",
    "agpl3-named": "* licensed under the gnu affero general public license version 3",
    "agpl3-grant": "* is free software you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely subject to the following restrictions",
    "boost-named": "distributed under the boost software license version 1 0",
    "boost-grant": "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license the software to use reproduce display distribute execute and transmit the software and to prepare derivative works of the software and to permit third parties to whom the software is furnished to do so all subject to the following",
    "mpl2-named": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "cc-by-named": "* licensed under cc by 4 0",
    "cc-by-sa-named": "* licensed under cc by sa 4 0",
    "cc-by-nc-named": "* licensed under cc by nc 4 0",
    "cc-by-nd-named": "* licensed under cc by nd 4 0",
    "cc-by-nc-sa-named": "* licensed under cc by nc sa 4 0",
    "cc-by-titled": "* licensed under a creative commons attribution 4 0 international license",
    "cc-by-sa-titled": "* licensed under a creative commons attribution sharealike 4 0 international license",
    "cc-by-nc-titled": "* licensed under a creative commons attribution noncommercial 4 0 international license",
    "cc-by-nd-titled": "* licensed under a creative commons attribution noderivatives 4 0 international license",
    "cc-by-nc-sa-titled": "* licensed under a creative commons attribution noncommercial sharealike 4 0 international license",
    "cc0-named": "* released under cc0 1 0",
    "unlicense": "this is free and unencumbered software released into the public domain",
}

#: Sentences in order, and the licence they make; earlier rules are tried first.
RULES = [
    (("mit-grant", "mit-notice", "as-is", "no-liability"), "MIT"),
    (("mit-grant", "mit-notice"), "MIT"),
    (("apache2-named", "apache2-no-use", "apache2-copy", "apache2-as-is"), "Apache-2.0"),
    (("apache2-defined", "apache2-no-use", "apache2-copy", "apache2-as-is"), "Apache-2.0"),
    (("apache2-granted", "apache2-no-use", "apache2-copy", "apache2-as-is"), "Apache-2.0"),
    (("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"), "BSD-3-Clause"),
    (("bsd-grant", "bsd-source", "bsd-binary"), "BSD-2-Clause"),
    (("isc-grant",), "ISC"),
    (("gpl-grant",), "GPL-3.0-or-later"),
    (("gpl2-grant",), "GPL-2.0-or-later"),
    (("lgpl3-grant",), "LGPL-3.0-or-later"),
    (("lgpl21-grant",), "LGPL-2.1-or-later"),
    (("agpl3-grant",), "AGPL-3.0-or-later"),
    (("zlib-grant",), "Zlib"),
    (("boost-grant",), "BSL-1.0"),
    (("boost-named",), "BSL-1.0"),
    (("lgpl21-named",), "LGPL-2.1"),
    (("agpl3-named",), "AGPL-3.0"),
    (("gpl3-named",), "GPL-3.0"),
    (("gpl2-named",), "GPL-2.0"),
    (("lgpl3-named",), "LGPL-3.0"),
    (("mpl2-named",), "MPL-2.0"),
    (("mit-named",), "MIT"),
    (("mit-licensed",), "MIT"),
    (("apache2-named",), "Apache-2.0"),
    (("apache2-defined",), "Apache-2.0"),
    (("apache2-granted",), "Apache-2.0"),
    (("cc-by-named",), "CC-BY-4.0"),
    (("cc-by-sa-named",), "CC-BY-SA-4.0"),
    (("cc-by-nc-named",), "CC-BY-NC-4.0"),
    (("cc-by-nd-named",), "CC-BY-ND-4.0"),
    (("cc-by-nc-sa-named",), "CC-BY-NC-SA-4.0"),
    (("cc-by-titled",), "CC-BY-4.0"),
    (("cc-by-sa-titled",), "CC-BY-SA-4.0"),
    (("cc-by-nc-titled",), "CC-BY-NC-4.0"),
    (("cc-by-nd-titled",), "CC-BY-ND-4.0"),
    (("cc-by-nc-sa-titled",), "CC-BY-NC-SA-4.0"),
    (("cc0-named",), "CC0-1.0"),
    (("unlicense",), "Unlicense"),
]
