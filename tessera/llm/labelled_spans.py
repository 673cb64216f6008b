"""Labelled texts that the personal-data model learns from.

Made up for training.  Each text has one candidate, in a layout that no check
covers.  ``#`` stands for a digit and ``*`` for a word.
"""

PERSONAL = [
    # Addresses in words.
    "* [at] * [dot] org", "*.* [at] * [dot] com", "* (at) * (dot) net", "*##[at]*[dot]com", "*(at)*.*(dot)org",
    "write to * [at] *.de", "mail * @ * . com", "contact *.* (at) * (dot) co (dot) uk", "*_* @ *.org", "*## @ * . net",
    # Phone numbers of seven and eight digits.
    "tel. ## ## ## ##", "* ## ## ## ##", "phone ## ## ## ##", "tel ### ## ##", "* 555-####", "* ###-####", "call ###-####",
    "* ### ####", "fax ### ####", "phone ####-####", "call #### ####", "tel. #######", "phone: ########", "mobile ########",
    # Longer ones, with and without an area code.
    "* (###) ###-####", "call (###) ###-####", "* (0##) ### ####", "* (###) ### ####", "* ###-###-####", "call ###-###-####",
    "* ### ### ####", "phone ### ### ####", "* ###.###.####", "* 0## ########", "* 0### ######", "* 0##/#######", "tel. 0##/########",
    "* 0# ## ## ## ##", "tel 0# ## ## ## ##", "* 6## ### ###", "* 0## #### ####", "* 00## ## #######", "* 1-###-###-####",
    "* 0##########", "* 0#########", "mobile 07#########", "cell ##########", "phone ###########", "call (0##) ###-####-##",
]
HARMLESS = [
    # Numbers of orders, parts and records.
    "order #######", "order ########", "order #########", "order no. ###-#######-#######", "invoice ########", "invoice 20##-######",
    "item ###-####", "item ### ####", "ref ####-####", "ref. ## ## ## ##", "ticket #######", "order ###-####", "order ### ### ####",
    "isbn 978-#-##-######-#", "isbn 978##########", "isbn #-###-#####-#", "issn ####-####", "page ####-####", "invoice (###) ###-####",
    "* #######", "* ########", "* #########", "* 1#########", "* ############", "* #############", "* ################", "* #### #### #### ####", "* ################ ################",
    "* ####-####-####-####", "card ################", "card #### #### #### ####", "token #######ead##f", "token ########b##c", "* #########e#a",
    # Dates, times and spans of years.
    "* 20##-0#-1#", "* 19##-1#-2#", "* 20##/0#/0#", "* 1#.0#.20##", "* 2#/1#/19##", "* 0#-0#-20##", "* 20##0#1#", "* 20##-0#-2# 1#", "call 20##-0#-1#",
    "* 19##-20##", "* 20## - 20##", "* 19##/20##", "tel. 1#.0#.20##", "* 20##-1#-0# 0#", "* 20## 20## 20##",
    # Versions, amounts and lists of numbers.
    "version #.##.####", "version ##.#.#####", "* #.##.#####", "* ##.#.####.###", "release 20##.##.##", "* #,###,###", "* ##,###,###", "* ###,###,###.##",
    "* #.###.###", "* ##.###.###,##", "* # ### ###", "* ######.##", "* #.########", "* ##,#########", "* 9##.4##.5##.6##",
    "* # # # # # # # #", "* # ## # ### # ##", "* ### ### ### ### ### ###", "* #### #### #### #### #### ####", "* #,#,#,#,#,#,#,#", "* 1/2/3/4/5/6/#/#",
    # Signs of an address without one.
    "* @ #.##", "* @ ##.##", "* @ *. *", "*@ *. *", "* @ ###.## *",
]
