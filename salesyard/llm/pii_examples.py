"""Labelled texts from which the personal-data tagger learns.

All names, numbers and addresses are made up.  ``[kind:...]`` marks personal data; texts
without a mark teach what isn't.
"""

LABELLED = """
Call me at [phone:555-010-4477] tomorrow
Phone: [phone:(555) 010-2231] ask for Ann
tel [phone:(212) 555-0143]
my number is [phone:555 010 9921] thanks
Fax [phone:212-555-0188] or mail
reach us on [phone:(020) 7946-0958] daily
mobile [phone:07700 900 123] after six
Telefon: [phone:030 901820 11] Berlin
call [phone:1-800-555-0199] now
Please ring [phone:(415) 555-0132] before noon
office phone [phone:555.010.7788] ext
text [phone:555-010-3344]
contact [phone:(303) 555-0175] or write
tel. [phone:0161 496 0123]
Appelez le [phone:01 99 00 12 34] demain
Tél. [phone:04 65 71 23 45] le matin
llame al [phone:91 555 01 22] hoy
write to [email:jürgen@example.org] soon
Mail: [email:anaïs.b@example.com] merci
login [email:root@localhost] only
send it to [email:müller@bücher.example] please
e-mail [email:admin@intranet] for access
mail [email:josé@example.net] hoy
server [ip:2001:db8::7334] is down
from [ip:fe80::1ff:fe23:4567] port 22
host [ip:2001:db8:85a3::8a2e:370:7334] answered
address [ip:2001:db8:0:1::42] blocked
card [card:4111.1111.1111.1111] expires soon
Visa [card:4000/0566/5566/5556] was charged
credit card [card:5555.5555.5555.4444] declined
in 2024 we sold 1500 units
the year 1999 and 2001 were good
Version 2.0 was released
Licensed under the Apache License, Version 2.0.
on 2024-05-17 at 12:30 we met
call 12 people in 3 days
order 4736962573099581 has shipped
heat 4736962573099581 inner
number 9597024294303453 beung
see 12.5.3 and 4.2 for details
pages 120-135 of volume 3
it costs $19.99 or 25,000 yen
token = "2abc3ff2ca8fb1e4c565a0eb63815530a948bdde"
commit 9f2c11ab34 fixed issue 4521
on 17.05.2024 um 14:00 Uhr
room 204 seats 35 people
the score was 3-2 after 90 minutes
ratio 16:9 and 1080p at 60 fps
ISBN 978-3-16-148410-0 in print
follow @someone or @user42 there
at 10:45:30 the run took 2.5s
RFC 2616 and RFC 7231 apply
1 2 3 4 5 6 7 8 9 10
0.25 0.75 1.50 2.25 3.00
10 000 000 people and 250 000 cars
item#12 item#13 item$$$ 42%
+1 and -1 are odd
temperature 21.5 C on day 14
section 3.1.4 page 17
id 20240517123045 stored
"""
